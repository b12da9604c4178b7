"""Connected components of a large graph, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.sinks import checkpoint_root


def connected_components(links: DataFrame, *, max_rounds: int = 60) -> DataFrame:
    """The smallest value that each end of a link can reach: (node, component).

    `links` has columns a and b of one orderable type; nulls and links of a node
    to itself are left out, and so are nodes without another link. Each round
    moves a node's larger, then its smaller neighbours to the smallest one, so
    that groups become stars after a number of rounds that grows with the
    logarithm of their size. No round pairs the members of a group. Every round
    is written to the shared checkpoint folder, so a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = small.filter("a <> b").distinct().checkpoint()
        # A star has one link for each member: no node has two smaller neighbours, and none is both a member and a centre.
        centres = after.select(F.col("b").alias("a")).distinct()
        unsettled = after.groupBy("a").count().filter("count > 1").select("a").union(after.select("a").join(centres, "a", "left_semi"))
        edges = after
        if unsettled.isEmpty():
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
    raise RuntimeError(f"components still change after {max_rounds} rounds")
