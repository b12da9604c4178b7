"""Marketing spend that no campaign accounts for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import money


def reconcile_unassigned_spend(channel_spend: DataFrame, campaign_spend: DataFrame) -> DataFrame:
    """Per day and channel of the channel totals: spend, the part allocated to
    campaigns (exact channel text), and the unassigned remainder."""
    allocated = campaign_spend.groupBy("date", "channel").agg(
        F.sum("spend_allocated").alias("spend_allocated")
    )
    j = channel_spend.select("date", "channel", "spend").join(allocated, ["date", "channel"], "left")
    alloc = money(F.coalesce(F.col("spend_allocated"), F.lit(0)))
    return j.select(
        "date",
        "channel",
        money("spend").alias("spend"),
        alloc.alias("spend_allocated"),
        money(F.col("spend") - alloc).alias("spend_unassigned"),
    )
