"""Approximate answers that stay cheap at any scale.

Distinct visitors use Apache DataSketches HLL sketches (``hll_sketch_agg``):
a group keeps a short list of hashed coupons while it is small (so small
counts are exact) and switches to a fixed 2^lg_k register array only when
it grows, and sketches merge map-side, so a hot day or campaign costs no
more than any other and no visitor pairs are shuffled. Gap quantiles use a
mergeable quantile summary (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.segments import order_gap_rows

# log2 of the HLL register count: 2^14 registers give a relative standard
# error below 1%, so a 5% error bound is more than five standard errors away.
HLL_LG_K = 14
# Accuracy of percentile_approx: the rank error is at most 1/ACCURACY of
# the number of values, well inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: str) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K)).cast("double")


def approx_campaign_daily_reach(sessions: DataFrame) -> DataFrame:
    """Per day and campaign: exact tagged sessions and estimated known visitors."""
    return (
        sessions.where(F.col("campaign_id").isNotNull())
        .groupBy(F.col("session_date").alias("date"), "campaign_id")
        .agg(
            F.countDistinct("session_id").alias("sessions"),
            distinct_estimate("customer_id").alias("customers_estimate"),
        )
    )


def approx_daily_visitors(sessions: DataFrame) -> DataFrame:
    """Per day: estimated distinct known visitors (anonymous sessions ignored)."""
    return sessions.groupBy(F.col("session_date").alias("date")).agg(
        distinct_estimate("customer_id").alias("visitors_estimate")
    )


def approx_repeat_gap_quantiles(orders: DataFrame) -> DataFrame:
    """Exact count and mean, approximate median and 75th percentile of the
    gaps between consecutive orders of each customer (clean orders).

    One gap per order after a customer's first, from the same per-day
    reduction and join the order segments use, so no customer's history is
    gathered in one place.
    """
    gaps = order_gap_rows(orders).where(F.col("gap").isNotNull())
    q = F.percentile_approx("gap", [0.5, 0.75], QUANTILE_ACCURACY)
    return gaps.agg(F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_days"), q.alias("q")).select(
        "gaps",
        F.col("mean_days").cast("double"),
        F.col("q")[0].cast("double").alias("median_days"),
        F.col("q")[1].cast("double").alias("p75_days"),
    )


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units, with their units.

    The per-product sum is a combinable aggregate (map-side partial sums),
    so it costs what a frequency sketch would while being exact; the
    threshold is applied to the few product rows against the grand total.
    """
    per_product = lines.groupBy("product_id").agg(F.sum("qty").alias("units"))
    total = F.sum("units").over(Window.partitionBy())
    return (
        per_product.withColumn("_total", total)
        .where(F.col("units") >= F.lit(share) * F.col("_total"))
        .select("product_id", F.col("units").cast("double").alias("units_estimate"))
    )
