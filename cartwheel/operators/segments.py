"""Order and customer lifecycle segments, and the gaps between orders.

Every order of a customer is compared with the customer's previous order.
Doing that with one window over all of a customer's orders would put a heavy
buyer's whole history (a reseller can hold a large share of all orders) into
one task. Instead the orders are first reduced to one row per customer and
order day, a set bounded by the calendar, and the window runs over those
days. Within a day every order after the first has a gap of 0, so only the
day's first order takes its label from the day rows; the others are found
by an anti-join on order_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import days_between

ACQUIRE, ENGAGE, WINBACK = "Acquire", "Engage", "Winback"
ORDER_SEGMENTS = (ACQUIRE, ENGAGE, WINBACK)


def as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def order_days(orders: DataFrame) -> DataFrame:
    """One row per customer and order day, with the previous order day.

    Columns: customer_id, order_date, first_order_id (lowest order_id of the
    day), orders_that_day, prev_date (NULL for the customer's first day).
    """
    days = orders.groupBy("customer_id", "order_date").agg(
        F.min("order_id").alias("first_order_id"),
        F.count(F.lit(1)).alias("orders_that_day"),
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return days.withColumn("prev_date", F.lag("order_date").over(w))


def classify_gap(gap: Column, is_first: Column, engage_days: int) -> Column:
    """Acquire for the first order; Engage up to ``engage_days``; else Winback."""
    return (
        F.when(is_first, F.lit(ACQUIRE))
        .when(gap <= F.lit(engage_days), F.lit(ENGAGE))
        .otherwise(F.lit(WINBACK))
    )


def order_gap_rows(orders: DataFrame) -> DataFrame:
    """Each clean order with the days since the customer's previous order.

    ``gap`` is NULL for the customer's first order, 0 for a later order on
    the same day, and otherwise the days back to the previous order day.
    Only the first order of each customer-day needs the previous day; it
    comes straight from the day rows. Every other order has gap 0 and is
    found by an anti-join on order_id, a unique key, so no customer or day
    is ever gathered in one task. Columns: order_id, customer_id,
    order_date, gap.
    """
    o = orders.select("order_id", "customer_id", "order_date")
    firsts = order_days(o).select(
        F.col("first_order_id").alias("order_id"),
        "customer_id",
        "order_date",
        days_between("order_date", "prev_date").alias("gap"),
    )
    later = o.join(firsts.select("order_id"), "order_id", "left_anti").withColumn("gap", F.lit(0))
    return firsts.unionByName(later)


def order_segments(orders: DataFrame, engage_days: int = 90) -> DataFrame:
    """Tag each clean order Acquire, Engage or Winback.

    ``orders`` must be clean (one row per order_id, customer and date set).
    Orders of a customer rank by (order_date, order_id); the first is
    Acquire, a later one Engage when its gap to the previous order is at
    most ``engage_days`` days (same day: gap 0), else Winback.
    Columns: date, order_id, segment.
    """
    g = order_gap_rows(orders)
    return g.select(
        F.col("order_date").alias("date"),
        "order_id",
        classify_gap(F.col("gap"), F.col("gap").isNull(), engage_days).alias("segment"),
    )


def recency_labels(hot_days: int, engage_days: int) -> tuple[str, str, str]:
    """Bucket labels built from the thresholds: '0-60', '61-180', '180+'."""
    return (f"0-{hot_days}", f"{hot_days + 1}-{engage_days}", f"{engage_days}+")


def customer_history(orders: DataFrame) -> DataFrame:
    """Per customer: order count, first and last order date (clean orders)."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("computed_first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def classify_customers(
    stats: DataFrame, as_of, hot_days: int = 60, engage_days: int = 180
) -> DataFrame:
    """Segment and recency bucket from order_count and last_order_date."""
    days = days_between(as_date(as_of), "last_order_date")
    hot, mid, cold = recency_labels(hot_days, engage_days)
    return stats.withColumn("days_since_last_order", days).withColumns(
        {
            "segment": F.when(F.col("order_count") == 1, "acquire")
            .when(F.col("days_since_last_order") <= engage_days, "engage")
            .otherwise("winback"),
            "recency_bucket": F.when(F.col("days_since_last_order") <= hot_days, hot)
            .when(F.col("days_since_last_order") <= engage_days, mid)
            .otherwise(cold),
        }
    )


def customer_segments(
    customers: DataFrame,
    orders: DataFrame,
    as_of: str | dt.date = "2025-09-30",
    hot_days: int = 60,
    engage_days: int = 180,
) -> DataFrame:
    """Lifecycle segment and recency bucket of each buying customer.

    One row per customer of ``customers`` with at least one clean order.
    ``first_order_date`` is the stored value; orders of unknown customers are
    ignored. The history is aggregated before the join (map-side partial
    aggregation), so a heavy buyer never becomes one oversized group.
    """
    stats = customer_history(orders).drop("computed_first_order_date")
    known = customers.select("customer_id", "first_order_date")
    joined = known.join(stats, "customer_id")
    return classify_customers(joined, as_of, hot_days, engage_days).select(
        "customer_id",
        "first_order_date",
        "order_count",
        "last_order_date",
        F.col("days_since_last_order").cast("int"),
        "segment",
        "recency_bucket",
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    """Weighted gaps between consecutive orders of each customer.

    Returns (gap int, n long): ``n`` consecutive pairs are ``gap`` days
    apart. A day with k orders gives k-1 zero gaps, and the day's first order
    one gap to the previous order day. The result has one row per distinct
    gap length, so it is small whatever the number of orders.
    """
    days = order_days(orders.select("order_id", "customer_id", "order_date"))
    within = days.where(F.col("orders_that_day") > 1).select(
        F.lit(0).alias("gap"), (F.col("orders_that_day") - 1).alias("n")
    )
    between = days.where(F.col("prev_date").isNotNull()).select(
        days_between("order_date", "prev_date").alias("gap"), F.lit(1).cast("long").alias("n")
    )
    return within.unionByName(between).groupBy("gap").agg(F.sum("n").alias("n"))
