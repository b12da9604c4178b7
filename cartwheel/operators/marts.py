"""The six reporting marts and the steps they are made of.

Inputs are the raw tables; orders are cleaned here with
:func:`cartwheel.operators.cleaning.clean_orders` by the callers in
``cartwheel.plans``, so a mart can also be fed an already-cleaned table.

Shape of the work, for large inputs:

* every fact is aggregated to its output grain (order, campaign-day,
  campaign-day-customer) before it is joined, so joins see reduced rows and
  hot keys are combined map-side;
* several distinct counts per campaign-day are computed from one
  campaign-day-customer aggregate instead of Spark's row-multiplying
  ``Expand`` for multiple ``countDistinct``;
* dimension tables (products, campaigns) are joined last, and the planner
  broadcasts them only when their measured size is under the broadcast
  threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.expressions import (
    blank_to_null,
    channel_from_name,
    channel_label,
    line_profit,
    line_revenue,
    money,
)
from cartwheel.operators.segments import ACQUIRE, ENGAGE, WINBACK
from cartwheel.sources.schemas import TOTAL

LONG = T.LongType()


def campaign_orders(orders: DataFrame) -> DataFrame:
    """Every clean order with its campaign, header money and a new-customer flag.

    The flag ignores the stored ``is_new_customer``: it is the three-valued
    ``order_date = first_order_date AND campaign_id IS NOT NULL`` (false
    without a campaign, NULL with a campaign but no stored first-order date).
    """
    flag = (F.col("order_date") == F.col("first_order_date")) & F.col("campaign_id").isNotNull()
    return orders.select(
        "order_id",
        F.col("order_date").alias("dt"),
        "campaign_id",
        "customer_id",
        "revenue",
        "gross_profit",
        flag.alias("is_new_customer"),
    )


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Units, revenue and profit per (order_id, order_line_id, product_id).

    The sums combine map-side before the shuffle, so a large group of
    re-sent copies of one line is folded where it is read instead of being
    sent whole to one task.
    """
    return lines.groupBy("order_id", "order_line_id", "product_id").agg(
        F.sum("qty").cast(LONG).alias("units"),
        money(F.sum(line_revenue())).alias("line_revenue"),
        money(F.sum(line_profit())).alias("line_gross_profit"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Line revenue and profit per order (all its order_lines rows)."""
    return lines.groupBy("order_id").agg(
        money(F.sum(line_revenue())).alias("line_revenue"),
        money(F.sum(line_profit())).alias("line_gross_profit"),
    )


FACT_COLUMNS = (
    "date",
    "order_id",
    "order_line_id",
    "product_id",
    "product_name",
    "category",
    "segment",
    "city",
    "state",
    "country",
    "customer_id",
    "units",
    "line_revenue",
    "line_gross_profit",
)


def order_line_fact(
    lines: DataFrame, orders: DataFrame, segments: DataFrame | None, products: DataFrame, by_date: bool = False
) -> DataFrame:
    """Order-line fact with product, ship-to place, customer and segment.

    ``orders`` are clean orders (or a subset of them, such as a date range),
    ``segments`` their order segments; without these the fact has no
    ``segment``, which saves reports on money alone the customers' histories. Lines of other orders and orders
    without lines drop out; an unknown product gives NULL name and category.
    Lines are aggregated before the join on order_id, where adaptive
    execution can split an order with very many lines across tasks.
    ``by_date`` gives the fact in the order of :func:`date_order_sort`. Rows are
    dealt by date before they get their product's texts, so these aren't shuffled.
    """
    header = orders.select(
        "order_id",
        F.col("order_date").alias("date"),
        "city",
        "state",
        "country",
        "customer_id",
    )
    fact = order_line_totals(lines).join(header, "order_id")
    if segments is not None:
        fact = fact.join(segments.select("order_id", "segment"), "order_id", "left")
    if by_date:
        fact = fact.repartitionByRange(*date_order_sort())
    fact = fact.join(products.select("product_id", "product_name", "category"), "product_id", "left").select(
        *(c for c in FACT_COLUMNS if c != "segment" or segments is not None)
    )
    return fact.orderBy(*date_order_sort()) if by_date else fact


def spend_daily(spend: DataFrame) -> DataFrame:
    """Per day and campaign: least raw channel text and allocated spend."""
    return spend.groupBy("date", "campaign_id").agg(
        F.min("channel").alias("channel"),
        money(F.sum("spend_allocated")).alias("spend"),
    )


def sessions_daily(sessions: DataFrame) -> DataFrame:
    """Distinct campaign-tagged sessions per day and campaign.

    Sessions that this function has counted before are returned as they are, so
    several marts can share one count.
    """
    if "sessions" in sessions.columns:
        return sessions
    return (
        sessions.where(F.col("campaign_id").isNotNull())
        .groupBy(F.col("session_date").alias("date"), "campaign_id")
        .agg(F.countDistinct("session_id").alias("sessions"))
    )


def header_orders_daily(orders: DataFrame) -> DataFrame:
    """Header measures per day and campaign (NULL campaign kept).

    orders, customers and new_customers (distinct customers ordering on
    their stored first-order date, with a campaign); revenue and profit are
    header sums. Reduced to campaign-day-customer first.
    """
    is_new = (F.col("order_date") == F.col("first_order_date")) & F.col("campaign_id").isNotNull()
    per_customer = orders.groupBy(
        F.col("order_date").alias("date"), "campaign_id", "customer_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(is_new).alias("is_new"),
        F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
    )
    return per_customer.groupBy("date", "campaign_id").agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_new")).alias("new_customers"),
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum("gross_profit")).alias("gross_profit"),
    )


SUMMARY_MEASURES: dict[str, T.DataType] = {
    "spend": TOTAL,
    "sessions": LONG,
    "orders": LONG,
    "customers": LONG,
    "new_customers": LONG,
    "revenue": TOTAL,
    "gross_profit": TOTAL,
}
SEGMENT_MEASURES: dict[str, T.DataType] = {
    "seg_acquire_customers": LONG,
    "seg_engage_customers": LONG,
    "seg_winback_customers": LONG,
}


def stack_daily(parts: list[DataFrame], measures: dict[str, T.DataType]) -> DataFrame:
    """Union daily parts, padding each one's missing measures with typed zeros,
    then sum per (date, campaign_id) and take the least channel text.

    A measure is NULL only when every contribution to it is NULL; a part that
    lacks the measure contributes 0 (padding with NULL would change sums).
    """
    cols = ["date", "campaign_id", "channel", *measures]
    padded = []
    for p in parts:
        fill = {m: F.lit(0).cast(t) for m, t in measures.items() if m not in p.columns}
        if "channel" not in p.columns:
            fill["channel"] = F.lit(None).cast("string")
        padded.append(p.withColumns(fill).select(*cols))
    stacked = padded[0]
    for p in padded[1:]:
        stacked = stacked.unionByName(p)
    aggs = [F.min("channel").alias("channel")]
    for m, t in measures.items():
        aggs.append(F.sum(m).cast(t).alias(m))
    return stacked.groupBy("date", "campaign_id").agg(*aggs)


def campaign_names(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "campaign_name")


def campaign_daily_summary(
    spend: DataFrame, sessions: DataFrame, orders: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Spend, sessions and header revenue per day and campaign.

    Untagged orders stay as one NULL-campaign row per day. ``channel`` is the
    least raw spend channel of the day, NULL without spend rows.
    """
    daily = stack_daily(
        [spend_daily(spend), sessions_daily(sessions), header_orders_daily(orders)],
        SUMMARY_MEASURES,
    )
    return daily.join(campaign_names(campaigns), "campaign_id", "left").select(
        "date", "campaign_id", "campaign_name", "channel", *SUMMARY_MEASURES
    )


def line_orders_daily(orders: DataFrame, segments: DataFrame, lines: DataFrame) -> DataFrame:
    """Tagged orders per day and campaign, valued from their lines, with the
    segment mix as distinct customers per segment."""
    tagged = orders.where(F.col("campaign_id").isNotNull()).select(
        "order_id", F.col("order_date").alias("date"), "campaign_id", "customer_id"
    )
    seg = F.col("segment")
    per_customer = (
        tagged.join(segments.select("order_id", "segment"), "order_id")
        .join(order_totals(lines), "order_id", "left")
        .groupBy("date", "campaign_id", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(seg == ACQUIRE).alias("n_acquire"),
            F.max(seg == ACQUIRE).alias("any_acquire"),
            F.max(seg == ENGAGE).alias("any_engage"),
            F.max(seg == WINBACK).alias("any_winback"),
            F.sum("line_revenue").alias("revenue"),
            F.sum("line_gross_profit").alias("gross_profit"),
        )
    )
    return per_customer.groupBy("date", "campaign_id").agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("n_acquire").alias("new_customers"),
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum("gross_profit")).alias("gross_profit"),
        F.count_if("any_acquire").alias("seg_acquire_customers"),
        F.count_if("any_engage").alias("seg_engage_customers"),
        F.count_if("any_winback").alias("seg_winback_customers"),
    )


def display_channel(day_channel, campaign_channel, campaign_name):
    """Day's channel, else the campaign's, '' as NULL, else the name suffix;
    then underscores to spaces and title case."""
    raw = blank_to_null(F.coalesce(day_channel, campaign_channel))
    return channel_label(F.coalesce(raw, channel_from_name(campaign_name)))


PERFORMANCE_COLUMNS = (
    "date",
    "campaign_id",
    "campaign_name",
    "channel",
    *SUMMARY_MEASURES,
    *SEGMENT_MEASURES,
)


def campaign_performance_daily(
    spend: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    segments: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Daily campaign performance from line revenue, with segment mix.

    Only tagged orders; every measure is 0 when absent. ``segments`` must be
    the order segments of the same clean ``orders``.
    """
    measures = {**SUMMARY_MEASURES, **SEGMENT_MEASURES}
    daily = stack_daily(
        [spend_daily(spend), sessions_daily(sessions), line_orders_daily(orders, segments, lines)],
        measures,
    ).withColumns({m: F.coalesce(F.col(m), F.lit(0).cast(t)) for m, t in measures.items()})
    campaign_channel = spend.groupBy("campaign_id").agg(F.min("channel").alias("campaign_channel"))
    return (
        daily.join(campaign_channel, "campaign_id", "left")
        .join(campaign_names(campaigns), "campaign_id", "left")
        .withColumn(
            "channel", display_channel(F.col("channel"), F.col("campaign_channel"), F.col("campaign_name"))
        )
        .select(*PERFORMANCE_COLUMNS)
    )


def date_order_sort() -> list:
    """Date, then order_id: stored facts cluster by date, so date-range
    reads skip row groups by their min/max statistics."""
    return [F.col("date"), F.col("order_id")]


def performance_sort() -> list:
    """Date, then campaign name with NULLs last (campaign_id breaks ties)."""
    return [F.col("date"), F.asc_nulls_last("campaign_name"), F.col("campaign_id")]
