"""Row-level data checks on the raw tables.

Each check returns either the offending rows or a small summary of counts.
Summaries reduce every table map-side before any join (child references are
counted per distinct value first), so a very frequent key value (a hot
campaign, a reseller account) is one pre-aggregated row, never one huge
group, and only tiny count rows reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import line_revenue, money
from cartwheel.operators.cleaning import clean_orders, distinct_orders, incomplete_order_rule
from cartwheel.operators.spreading import PLAIN_ROWS_PER_TASK, spread_by
from cartwheel.sources.schemas import PRIMARY_KEYS


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def primary_key_summary(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """checked, null_keys, duplicate_keys and excess_rows for one table."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    spread = spread_by(df.select(*keys), keys, df.count(), PLAIN_ROWS_PER_TASK)
    groups = spread.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("has_null", any_null)
    dup = (~F.col("has_null")) & (F.col("n") > 1)
    return groups.agg(
        F.sum("n").alias("checked"),
        F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(0)).alias("null_keys"),
        F.count_if(dup).alias("duplicate_keys"),
        F.sum(F.when(dup, F.col("n") - 1).otherwise(0)).alias("excess_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("checked", "null_keys", "duplicate_keys", "excess_rows")],
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate and NULL keys of every table against its declared key."""
    return union_all(
        [primary_key_summary(tables[t], t, k) for t, k in PRIMARY_KEYS.items() if t in tables]
    )


# Declared references: (child table, child column, parent table); the parent
# column has the same name.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("web_sessions", "customer_id", "shop_customers"),
    ("web_sessions", "campaign_id", "shop_campaigns"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_orders", "session_id", "web_sessions"),
    ("shop_orders", "campaign_id", "shop_campaigns"),
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "product_id", "shop_products"),
    ("campaign_spend", "campaign_id", "shop_campaigns"),
)
ORDERS_WITHOUT_LINES = "shop_orders without order_lines"


def foreign_key_summary(child: DataFrame, column: str, parent: DataFrame, rule: str) -> DataFrame:
    """checked = non-NULL child references, violations = those without parent.

    References are counted per distinct value first, then looked up among the
    parent's distinct keys, so either table is read once. Those may be as many as
    the parent's rows, and are spread over as many tasks as that takes.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = spread_by(parent.select(column), column, parent.count(), PLAIN_ROWS_PER_TASK)
    parents = keys.distinct().withColumn("_has", F.lit(True))
    return refs.join(parents, column, "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("_has").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("violations"),
    ).select(F.lit(rule).alias("rule"), "checked", "violations")


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    ids = orders.select("order_id").distinct()
    with_lines = lines.select("order_id").distinct().withColumn("_has", F.lit(True))
    j = ids.join(with_lines, "order_id", "left")
    return j.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("_has").isNull()).alias("violations"),
    ).select(F.lit(ORDERS_WITHOUT_LINES).alias("rule"), "checked", "violations")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan references per declared foreign key, and orders with no lines."""
    parts = [
        foreign_key_summary(tables[c], col, tables[p], f"{c}.{col} -> {p}")
        for c, col, p in FOREIGN_KEYS
    ]
    parts.append(orders_without_lines(tables["shop_orders"], tables["order_lines"]))
    return union_all(parts)


def check_required_columns(orders: DataFrame) -> DataFrame:
    """Orders lacking a customer or an order date, once per order_id."""
    return distinct_orders(orders.where(incomplete_order_rule())).select(
        "order_id",
        F.col("customer_id").isNull().alias("missing_customer"),
        F.col("order_date").isNull().alias("missing_date"),
    )


# Money columns that must not be negative (profit may legitimately be).
NON_NEGATIVE_MONEY: dict[str, tuple[str, ...]] = {
    "shop_products": ("base_price", "base_price_original"),
    "order_lines": ("list_price", "net_price", "unit_cogs"),
    "shop_orders": ("revenue",),
    "campaign_spend": ("spend", "spend_allocated"),
    "channel_spend": ("spend",),
}


def check_non_negative_money(tables: dict[str, DataFrame]) -> DataFrame:
    """Per money column: non-NULL values checked and negative ones found.

    One scan per table computes all of its columns' counts at once.
    """
    parts = []
    for table, cols in NON_NEGATIVE_MONEY.items():
        aggs = []
        for c in cols:
            aggs += [F.count(c).alias(f"{c}__checked"), F.count_if(F.col(c) < 0).alias(f"{c}__bad")]
        wide = tables[table].agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"{c}__checked").alias("checked"),
                F.col(f"{c}__bad").alias("violations"),
            )
            for c in cols
        ]
        parts.append(wide.select(F.inline(F.array(*rows))))
    return union_all(parts)


def revenue_comparison(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order once with header revenue, line revenue and whether they agree."""
    totals = lines.groupBy("order_id").agg(money(F.sum(line_revenue())).alias("line_revenue"))
    header = distinct_orders(orders).select("order_id", F.col("revenue").alias("header_revenue"))
    return header.join(totals, "order_id", "left").withColumn(
        "consistent", F.col("header_revenue").eqNullSafe(F.col("line_revenue"))
    )


def check_revenue_consistency(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose header revenue differs (NULL-safe) from their line revenue."""
    return revenue_comparison(orders, lines).where(~F.col("consistent")).select(
        "order_id", "header_revenue", "line_revenue"
    )


def check_first_order_dates(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose stored first-order date differs from their earliest order."""
    first = clean_orders(orders).groupBy("customer_id").agg(
        F.min("order_date").alias("computed_first_order_date")
    )
    j = customers.select("customer_id", F.col("first_order_date").alias("stored_first_order_date")).join(
        first, "customer_id", "left"
    )
    return j.where(
        ~F.col("stored_first_order_date").eqNullSafe(F.col("computed_first_order_date"))
    ).select(
        "customer_id",
        "stored_first_order_date",
        "computed_first_order_date",
        F.datediff("computed_first_order_date", "stored_first_order_date").alias("day_difference"),
    )


def outside_window(d: str, start: str = "start_date", end: str = "end_date"):
    return (F.col(start).isNotNull() & (F.col(d) < F.col(start))) | (
        F.col(end).isNotNull() & (F.col(d) > F.col(end))
    )


def check_campaign_date_window(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame, spend: DataFrame
) -> DataFrame:
    """Sessions, orders and spend rows dated outside their campaign's run."""
    win = campaigns.select("campaign_id", "start_date", "end_date")
    s = (
        sessions.join(win, "campaign_id")
        .where(outside_window("session_date"))
        .groupBy("campaign_id")
        .agg(F.countDistinct("session_id").alias("sessions_outside"))
    )
    o = (
        orders.where(F.col("order_date").isNotNull())
        .join(win, "campaign_id")
        .where(outside_window("order_date"))
        .groupBy("campaign_id")
        .agg(F.countDistinct("order_id").alias("orders_outside"))
    )
    p = (
        spend.join(win, "campaign_id")
        .where(outside_window("date"))
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("spend_rows_outside"))
    )
    measures = ("sessions_outside", "orders_outside", "spend_rows_outside")
    padded = [
        df.withColumns({m: F.lit(0).cast("long") for m in measures if m not in df.columns})
        .select("campaign_id", *[F.col(m).cast("long").alias(m) for m in measures])
        for df in (s, o, p)
    ]
    return union_all(padded).groupBy("campaign_id").agg(
        *[F.sum(m).cast("long").alias(m) for m in measures]
    )


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """All row-level checks stacked as (check_name, subject, checked, violations)."""
    keys = check_primary_keys(tables).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(check).alias("check_name"), F.col("table_name").alias("subject"),
                             "checked", F.col(count).alias("violations"))
                    for check, count in (("null_key", "null_keys"), ("duplicate_key", "excess_rows"))
                ]
            )
        )
    )
    fk = check_foreign_keys(tables)
    money_ = check_non_negative_money(tables)
    orders, lines = tables["shop_orders"], tables["order_lines"]
    required = distinct_orders(orders).agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(incomplete_order_rule()).alias("violations")
    )
    consistency = revenue_comparison(orders, lines).agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(~F.col("consistent")).alias("violations")
    )
    cols = ["check_name", "subject", "checked", "violations"]
    return union_all(
        [
            keys,
            fk.select(F.lit("foreign_key").alias("check_name"), F.col("rule").alias("subject"),
                      "checked", "violations"),
            money_.select(F.lit("negative_money").alias("check_name"),
                          F.concat_ws(".", "table_name", "column_name").alias("subject"),
                          "checked", "violations"),
            required.select(F.lit("required_value").alias("check_name"),
                            F.lit("shop_orders").alias("subject"), "checked", "violations"),
            consistency.select(F.lit("header_vs_lines").alias("check_name"),
                               F.lit("shop_orders").alias("subject"), "checked", "violations"),
        ]
    ).select(*[F.col(c).cast("long").alias(c) if c in ("checked", "violations") else c for c in cols])
