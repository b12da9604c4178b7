"""Jobs for the data checks, the cleaning of raw tables and their loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import cleaning, quality
from cartwheel.operators.aliases import place_aliases
from cartwheel.operators.spend import reconcile_unassigned_spend
from cartwheel.sources.schemas import PRIMARY_KEYS, RAW_TABLES
from cartwheel.sources.sinks import output_path, write_named, write_table
from cartwheel.sources.tables import ShopTables, read_table


def run_check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_primary_keys(ShopTables(spark, source).all())


def run_check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_foreign_keys(ShopTables(spark, source).all())


def run_check_required_columns(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_required_columns(ShopTables(spark, source).shop_orders)


def run_check_non_negative_money(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_non_negative_money(ShopTables(spark, source).all())


def run_check_revenue_consistency(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return quality.check_revenue_consistency(t.shop_orders, t.order_lines)


def run_check_first_order_dates(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return quality.check_first_order_dates(t.shop_customers, t.shop_orders)


def run_check_campaign_date_window(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return quality.check_campaign_date_window(
        t.shop_campaigns, t.web_sessions, t.shop_orders, t.campaign_spend
    )


def run_data_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the summary, append it with the run date to the history table
    ``data_quality_history`` and return this run's rows read back."""
    run_id, run_date = str(uuid.uuid4()), spark.sql("select current_date()").first()[0]
    summary = quality.data_quality_summary(ShopTables(spark, source).all()).withColumns(
        {"run_id": F.lit(run_id), "run_date": F.lit(run_date), "run_ts": F.current_timestamp()}
    )
    path = output_path(spark, "data_quality_history")
    summary.write.mode("append").partitionBy("run_date").parquet(path)
    return (
        spark.read.parquet(path)
        .where((F.col("run_date") == F.lit(run_date)) & (F.col("run_id") == run_id))
        .select("check_name", "subject", "checked", "violations")
    )


def run_dedupe_sessions(spark: SparkSession, source: str) -> DataFrame:
    sessions = ShopTables(spark, source).web_sessions
    out = cleaning.dedupe_sessions(sessions, cleaning.number_origins(sessions))
    return write_named(out, "web_sessions_deduplicated")


def run_dedupe_order_lines(spark: SparkSession, source: str) -> DataFrame:
    out = cleaning.dedupe_order_lines(ShopTables(spark, source).order_lines)
    return write_named(out, "order_lines_deduplicated")


def run_normalize_locations(spark: SparkSession, source: str, aliases: DataFrame | None = None) -> DataFrame:
    out = cleaning.normalize_locations(ShopTables(spark, source).shop_orders, aliases)
    return write_named(out, "order_places")


def run_place_aliases(spark: SparkSession, source: str) -> DataFrame:
    """Writes the aliases as a table that ``run_normalize_locations`` takes."""
    return write_named(place_aliases(cleaning.normalize_locations(ShopTables(spark, source).shop_orders)), "place_aliases")


def run_bucket_untagged_sessions(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.bucket_untagged_sessions(ShopTables(spark, source).web_sessions)


def run_reconcile_unassigned_spend(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    out = reconcile_unassigned_spend(t.channel_spend, t.campaign_spend)
    return write_named(out, "marketing_spend_unassigned")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _table_counts(table: str, **counts: DataFrame) -> DataFrame:
    """One row (table_name, counts...) from one-row count frames, by union and sum."""
    names = list(counts)
    parts = [
        df.select(*[(F.col(n) if n == name else F.lit(0).cast("long")).alias(n) for n in names])
        for name, df in counts.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.sum(n).cast("long").alias(n) for n in names]).select(
        F.lit(table).alias("table_name"), *names
    )


def clean_raw_tables(spark: SparkSession, source: str, output: str, aliases: DataFrame | None = None) -> DataFrame:
    """Write cleaned orders, sessions and lines, and quarantined orders.

    Orders: exact repeats removed; orders lacking a customer or date go to
    ``shop_orders_quarantine`` with the failed rule; the rest keep every
    column with city, state and country normalised. Sessions and lines are
    de-duplicated as :func:`cleaning.dedupe_sessions` and
    :func:`cleaning.dedupe_order_lines` define. Every output is replaced in
    full, so a rerun gives identical tables.
    """
    t = ShopTables(spark, source)
    root = output.rstrip("/")
    rule = (
        F.when(F.col("customer_id").isNull() & F.col("order_date").isNull(), "missing customer_id and order_date")
        .when(F.col("customer_id").isNull(), "missing customer_id")
        .when(F.col("order_date").isNull(), "missing order_date")
    )
    quarantined = write_table(
        cleaning.distinct_orders(t.shop_orders.where(cleaning.incomplete_order_rule())).withColumn("failed_rule", rule),
        f"{root}/shop_orders_quarantine",
    )
    kept = cleaning.normalize_places(cleaning.clean_orders(t.shop_orders), aliases)
    clean_orders = write_table(kept.select(*t.shop_orders.columns), f"{root}/shop_orders")
    visits = cleaning.dedupe_sessions(t.web_sessions, cleaning.number_origins(t.web_sessions))
    sessions = write_table(visits, f"{root}/web_sessions")
    lines = write_table(cleaning.dedupe_order_lines(t.order_lines), f"{root}/order_lines")
    zero = spark.range(1).select(F.lit(0).cast("long").alias("rows_quarantined"))
    return (
        _table_counts(
            "shop_orders",
            rows_in=_count(t.shop_orders, "rows_in"),
            rows_out=_count(clean_orders, "rows_out"),
            rows_quarantined=_count(quarantined, "rows_quarantined"),
        )
        .unionByName(
            _table_counts("web_sessions", rows_in=_count(t.web_sessions, "rows_in"),
                          rows_out=_count(sessions, "rows_out"), rows_quarantined=zero)
        )
        .unionByName(
            _table_counts("order_lines", rows_in=_count(t.order_lines, "rows_in"),
                          rows_out=_count(lines, "rows_out"), rows_quarantined=zero)
        )
    )


def run_clean_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    return clean_raw_tables(spark, source, output_path(spark, "clean"))


# Rows a typed load sets aside: a NULL key column, or an order without a
# customer or an order date.
QUARANTINE_COLUMNS: dict[str, tuple[str, ...]] = {
    **PRIMARY_KEYS,
    "shop_orders": ("order_id", "customer_id", "order_date"),
}


def quarantine_reason(table: str):
    """NULL when the row loads; else the names of its NULL required columns."""
    cols = QUARANTINE_COLUMNS[table]
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.when(missing != "", F.concat(F.lit("NULL "), missing))


def load_tables(spark: SparkSession, frames: dict[str, DataFrame], output: str) -> DataFrame:
    """Split each typed table into loaded rows and quarantined rows (with the
    reason) and replace both tables under ``output``. Returns per table
    rows_read, rows_loaded and rows_quarantined."""
    root = output.rstrip("/")
    results = []
    for name, df in frames.items():
        tagged = df.withColumn("quarantine_reason", quarantine_reason(name))
        loaded = write_table(
            tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason"), f"{root}/{name}"
        )
        bad = write_table(tagged.where(F.col("quarantine_reason").isNotNull()), f"{root}/_quarantine/{name}")
        counts = _table_counts(
            name,
            rows_loaded=_count(loaded, "rows_loaded"),
            rows_quarantined=_count(bad, "rows_quarantined"),
        )
        results.append(
            counts.select(
                "table_name",
                (F.col("rows_loaded") + F.col("rows_quarantined")).alias("rows_read"),
                "rows_loaded",
                "rows_quarantined",
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def load_raw_tables(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Typed load of the eight raw Parquet tables with declared schemas."""
    return load_tables(spark, {n: read_table(spark, source, n) for n in RAW_TABLES}, output)


def run_load_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    return load_raw_tables(spark, source, output_path(spark, "raw"))


def load_csv_extracts(spark: SparkSession, csv_root: str, output: str, multi_line: bool = True) -> DataFrame:
    """Load the eight raw tables from CSV extracts under ``csv_root`` (one
    folder or file per table, named after it) into typed Parquet tables
    under ``output``, replacing them. Returns (table_name, rows_loaded)
    counted on the written tables. Where no field holds a line break, set
    ``multi_line`` to False, and many tasks share the reading of a large file."""
    from cartwheel.sources.csv_load import read_csv_table

    root = output.rstrip("/")
    counts = []
    for name in RAW_TABLES:
        loaded = write_table(read_csv_table(spark, f"{csv_root.rstrip('/')}/{name}", name, multi_line), f"{root}/{name}")
        counts.append(loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(name).alias("table_name"), "rows_loaded"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
