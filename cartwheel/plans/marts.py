"""Jobs that build the six reporting marts.

Each ``run_*`` takes a SparkSession and the directory holding the raw
tables, replaces its mart table and returns the table read back.
:func:`build_reporting_marts` refreshes all six from one snapshot, and
:func:`refresh_clean_warehouse` does so from cleaned tables and checks the
marts before it publishes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import marts
from cartwheel.operators.cleaning import clean_orders
from cartwheel.operators.reports import zero_money
from cartwheel.operators.segments import customer_segments, order_segments
from cartwheel.plans.quality import clean_raw_tables
from cartwheel.sources.published import publish_together, read_stored
from cartwheel.sources.schemas import TOTAL
from cartwheel.sources.sinks import checkpoint_root, output_path, write_named
from cartwheel.sources.tables import ShopTables

AS_OF = "2025-09-30"


def cleaned_orders(t: ShopTables, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Clean orders computed once and checkpointed to the shared checkpoint
    folder. Jobs that read orders in several branches (header, segments,
    campaign aggregates) then de-duplicate them once instead of once per
    branch, and the lineage below is cut. Only ``columns`` are shuffled and kept."""
    checkpoint_root(t.spark)
    return clean_orders(t.shop_orders.select(*columns)).checkpoint(eager=True)


def segments_of(t: ShopTables, engage_days: int = 90) -> DataFrame:
    return order_segments(clean_orders(t.shop_orders), engage_days)


def order_line_fact_of(t: ShopTables, segments: DataFrame | None = None) -> DataFrame:
    orders = cleaned_orders(t)
    seg = segments if segments is not None else order_segments(orders)
    return marts.order_line_fact(t.order_lines, orders, seg, t.shop_products)


def campaign_daily_summary_of(t: ShopTables) -> DataFrame:
    return marts.campaign_daily_summary(
        t.campaign_spend, t.web_sessions, clean_orders(t.shop_orders), t.shop_campaigns
    )


def campaign_performance_daily_of(t: ShopTables, segments: DataFrame | None = None) -> DataFrame:
    orders = cleaned_orders(t)
    seg = segments if segments is not None else order_segments(orders)
    return marts.campaign_performance_daily(
        t.campaign_spend, t.web_sessions, orders, t.order_lines, seg, t.shop_campaigns
    )


def run_order_segments(spark: SparkSession, source: str, engage_days: int = 90) -> DataFrame:
    return write_named(segments_of(ShopTables(spark, source), engage_days), "order_segments", sort=marts.date_order_sort())


def run_customer_segments(
    spark: SparkSession, source: str, as_of=AS_OF, hot_days: int = 60, engage_days: int = 180
) -> DataFrame:
    t = ShopTables(spark, source)
    out = customer_segments(t.shop_customers, clean_orders(t.shop_orders), as_of, hot_days, engage_days)
    return write_named(out, "customer_segments")


def run_campaign_orders(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return write_named(marts.campaign_orders(clean_orders(t.shop_orders)), "campaign_orders")


def run_order_line_fact(spark: SparkSession, source: str) -> DataFrame:
    """Writes the segments first, then builds the fact from that output."""
    t = ShopTables(spark, source)
    orders = cleaned_orders(t)
    seg = write_named(order_segments(orders), "order_segments", sort=marts.date_order_sort())
    return write_named(marts.order_line_fact(t.order_lines, orders, seg, t.shop_products, by_date=True), "order_line_fact")


def run_campaign_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    return write_named(campaign_daily_summary_of(ShopTables(spark, source)), "campaign_daily_summary")


def run_campaign_performance_daily(spark: SparkSession, source: str) -> DataFrame:
    """Writes the segments first, then the mart sorted by date and name."""
    t = ShopTables(spark, source)
    orders = cleaned_orders(t)
    seg = write_named(order_segments(orders), "order_segments", sort=marts.date_order_sort())
    mart = marts.campaign_performance_daily(
        t.campaign_spend, t.web_sessions, orders, t.order_lines, seg, t.shop_campaigns
    )
    return write_named(
        mart,
        "campaign_performance_daily",
        sort=marts.performance_sort(),
    )


MART_KEYS = {
    "order_segments": ["order_id"],
    "customer_segments": ["customer_id"],
    "campaign_orders": ["order_id"],
    "order_line_fact": ["order_id", "order_line_id", "product_id"],
    "campaign_daily_summary": ["date", "campaign_id"],
    "campaign_performance_daily": ["date", "campaign_id"],
}
MART_ORDER = tuple(MART_KEYS)
MART_REVENUE = {
    "campaign_orders": "revenue",
    "order_line_fact": "line_revenue",
    "campaign_daily_summary": "revenue",
    "campaign_performance_daily": "revenue",
}


@dataclass(frozen=True)
class SegmentDays:
    """Days that bound the segments: of orders, then the hot and the engaged ones of customers."""

    order_engage: int = 90
    customer_hot: int = 60
    customer_engage: int = 180


def write_marts(
    tables: Mapping[str, DataFrame], orders: DataFrame, output: str, as_of: str | dt.date, days: SegmentDays
) -> tuple[str, dict[str, DataFrame]]:
    """Writes a new build of the six marts beside the published one, in dependency order.

    ``orders`` are clean. The order segments are written first and read back by the
    line fact and the performance mart, so both see the segments of this build.
    """
    spark, build, written = orders.sparkSession, uuid.uuid4().hex, {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        folder = f"{output.rstrip('/')}/{name}/build={build}"
        rows.write.parquet(folder)
        written[name] = spark.read.parquet(folder)
        return written[name]

    spend, sessions, lines, campaigns = (tables[t] for t in ("campaign_spend", "web_sessions", "order_lines", "shop_campaigns"))
    seg = write("order_segments", order_segments(orders, days.order_engage).orderBy(*marts.date_order_sort()))
    write("customer_segments", customer_segments(tables["shop_customers"], orders, as_of, days.customer_hot, days.customer_engage))
    write("campaign_orders", marts.campaign_orders(orders))
    write("order_line_fact", marts.order_line_fact(lines, orders, seg, tables["shop_products"], by_date=True))
    # Both campaign marts need the daily counts, so the sessions are read and shuffled once.
    checkpoint_root(spark)
    visits = marts.sessions_daily(sessions).checkpoint()
    write("campaign_daily_summary", marts.campaign_daily_summary(spend, visits, orders, campaigns))
    performance = marts.campaign_performance_daily(spend, visits, orders, lines, seg, campaigns)
    write("campaign_performance_daily", performance.orderBy(*marts.performance_sort()))
    return build, written


def summarize_marts(written: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and revenue of each mart; segments have no revenue."""
    none = F.lit(None).cast(TOTAL)
    sums = [
        rows.agg(
            F.count(F.lit(1)).alias("row_count"),
            (zero_money(F.sum(MART_REVENUE[name])) if name in MART_REVENUE else none).alias("revenue"),
        ).select(F.lit(name).alias("mart"), "row_count", "revenue")
        for name, rows in written.items()
    ]
    return reduce(DataFrame.unionByName, sums)


def build_reporting_marts(
    spark: SparkSession, source: str, output: str, as_of: str | dt.date = AS_OF, days: SegmentDays = SegmentDays()
) -> DataFrame:
    """Full refresh of all six marts under ``output``, published together.

    A run that stops leaves the published marts as they were, and a rerun builds
    all of them anew from the same inputs, so old and new rows never mix. Read them
    with ``read_stored``. Returns (mart, row_count), counted on the written tables.
    """
    t = ShopTables(spark, source)
    build, written = write_marts(t.all(), cleaned_orders(t), output, as_of, days)
    publish_together(spark, output, build, written)
    return summarize_marts(written).drop("revenue")


def check_mart_keys(written: Mapping[str, DataFrame]) -> None:
    """Fails if a mart has two rows with the same key."""
    repeated = [n for n, rows in written.items() if not rows.groupBy(*MART_KEYS[n]).count().where("count > 1").isEmpty()]
    if repeated:
        raise ValueError(f"not published, as keys repeat in {', '.join(repeated)}")


def refresh_clean_warehouse(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: str | dt.date = AS_OF,
    days: SegmentDays = SegmentDays(),
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Nightly run: cleans the raw tables, builds the six marts from them, checks them and publishes them together.

    Cleaned tables and quarantined orders go to ``output/clean``, the marts to
    ``output/marts``. If a mart's key isn't unique, the run fails and the marts
    published before stay. Returns (mart, row_count, revenue) of the new ones.
    """
    root = output.rstrip("/")
    clean_raw_tables(spark, source, f"{root}/clean", aliases)
    cleaned = {name: read_stored(spark, f"{root}/clean/{name}") for name in ("shop_orders", "web_sessions", "order_lines")}
    # Clean lines have no copies to add up before they are shuffled, so they go straight to where their order is.
    cleaned["order_lines"] = cleaned["order_lines"].repartition("order_id")
    build, written = write_marts(ShopTables(spark, source).all() | cleaned, cleaned["shop_orders"], f"{root}/marts", as_of, days)
    check_mart_keys(written)
    publish_together(spark, f"{root}/marts", build, written)
    return summarize_marts(written)


def run_refresh_clean_warehouse(spark: SparkSession, source: str) -> DataFrame:
    return refresh_clean_warehouse(spark, source, output_path(spark, "warehouse"))


def run_build_reporting_marts(spark: SparkSession, source: str) -> DataFrame:
    return build_reporting_marts(spark, source, output_path(spark, "reporting_marts"))


def run_clustered_fact_write(spark: SparkSession, source: str, buckets: int = 16) -> DataFrame:
    """The order-line fact stored bucketed by product_id and sorted by
    customer_id then date within files, read back as written."""
    from cartwheel.sources.sinks import write_clustered_table

    fact = order_line_fact_of(ShopTables(spark, source))
    return write_clustered_table(
        fact,
        "order_line_fact_clustered",
        output_path(spark, "order_line_fact_clustered"),
        cluster_by="product_id",
        sort_by=["customer_id", "date"],
        buckets=buckets,
    )
