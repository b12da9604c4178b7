"""Streaming jobs: order segments, session de-duplication, daily tagged
sessions, daily sales and the daily campaign summary, kept current from
streams of the raw tables.

Each job reads its input with :func:`tables.stream_table`, keeps progress
in a checkpoint under the session's checkpoint folder and maintains its
tables with ``foreachBatch`` (see :mod:`cartwheel.streaming.tables` for why
a replayed batch is harmless). The heavy recomputation in a batch reuses
the batch operators, restricted by semi-joins to the keys the batch
touches. ``availableNow`` processes everything that has arrived and stops;
a scheduler can rerun it, or a long-running trigger can be used instead.

State and outputs live under ``<root>/<job>`` where ``root`` is the tables
root of the session; ``state`` names a separate state folder per input, so
one job run over different inputs never mixes them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.cleaning import incomplete_order_rule
from cartwheel.operators.marts import campaign_daily_summary, SUMMARY_MEASURES
from cartwheel.operators.segments import order_segments
from cartwheel.sources.sinks import checkpoint_root, tables_root
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.tables import read_table
from cartwheel.sources.published import open_catalog, read_stored
from cartwheel.streaming.tables import (
    FILES_PER_TRIGGER,
    PART,
    append_new,
    in_partitions_of,
    month_of,
    stream_table,
    upsert,
)

ORDER_KEYS = ("order_id", "customer_id", "order_date")


def state_folder(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(tables folder, checkpoint folder) of one job over one input location."""
    # progress and outputs are paired: a new tables root or catalog never resumes an old checkpoint
    tag = hashlib.sha1(f"{source.rstrip('/')}|{tables_root(spark)}|{open_catalog(spark)}".encode()).hexdigest()[:12]
    return f"{tables_root(spark)}/streams/{job}/{tag}", f"{checkpoint_root(spark)}/streams/{job}/{tag}"


def run_stream(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def complete_orders(orders: DataFrame) -> DataFrame:
    return orders.where(~incomplete_order_rule())


def stream_order_segments(spark: SparkSession, source: str, engage_days: int = 90, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Order segments kept current from the order stream.

    A late or back-dated order changes its own label and the label of the
    customer's next order, so each batch recomputes the segments of the
    customers it touches from all their known orders, and upserts only the
    rows whose label changed.
    """
    root, ckpt = state_folder(spark, "order_segments", source)
    known_path, out_path = f"{root}/known_orders", f"{root}/segments"

    def batch(df: DataFrame, batch_id: int) -> None:
        new = complete_orders(df).select(*ORDER_KEYS)
        append_new(new, known_path, ["order_id"], "order_date")
        touched = new.select("customer_id").distinct()
        known = read_stored(spark, known_path).select(*ORDER_KEYS)
        history = known.join(touched, "customer_id", "left_semi")
        upsert(order_segments(history, engage_days), out_path, ["order_id"], "date")

    run_stream(stream_table(spark, source, "shop_orders", files_per_trigger), batch, ckpt)
    return read_stored(spark, out_path).select("date", "order_id", "segment")


SESSION_COLUMNS = ("session_id", "customer_id", "session_date", "channel", "source", "medium", "campaign_id")


def stream_session_dedupe(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Each session_id appended once to the output, across restarts too."""
    root, ckpt = state_folder(spark, "session_dedupe", source)
    out_path = f"{root}/sessions"

    def batch(df: DataFrame, batch_id: int) -> None:
        append_new(df, out_path, ["session_id"], "session_date")

    run_stream(stream_table(spark, source, "web_sessions", files_per_trigger), batch, ckpt)
    return read_stored(spark, out_path).select(*SESSION_COLUMNS)


def stream_campaign_sessions_daily(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Distinct tagged sessions per day and campaign, late rows included.

    New sessions are kept once in a known-sessions table; the (day,
    campaign) groups a batch touches are recounted from it, so a late row
    updates its day and a repeated row changes nothing.
    """
    root, ckpt = state_folder(spark, "campaign_sessions_daily", source)
    known_path, out_path = f"{root}/known_sessions", f"{root}/daily"

    def batch(df: DataFrame, batch_id: int) -> None:
        tagged = df.where(F.col("campaign_id").isNotNull()).select("session_id", "session_date", "campaign_id")
        append_new(tagged, known_path, ["session_id"], "session_date")
        touched = tagged.select(F.col("session_date").alias("date"), "campaign_id").distinct()
        months = touched.select(month_of("date").alias(PART)).distinct()
        known = read_stored(spark, known_path).where(in_partitions_of(months))
        counts = (
            known.groupBy(F.col("session_date").alias("date"), "campaign_id")
            .agg(F.count(F.lit(1)).alias("sessions"))
            .join(touched, ["date", "campaign_id"], "left_semi")
        )
        upsert(counts, out_path, ["date", "campaign_id"], "date")

    run_stream(stream_table(spark, source, "web_sessions", files_per_trigger), batch, ckpt)
    return read_stored(spark, out_path).select("date", "campaign_id", "sessions")


def stream_daily_sales(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Daily orders, buyers and header revenue from the order stream.

    Rows lacking a customer or an order date go to a quarantine table.
    Clean orders are kept once in a known-orders table, and the days a batch
    touches are recomputed from it, so a re-sent row never changes a total.
    """
    root, ckpt = state_folder(spark, "daily_sales", source)
    known_path, out_path, bad_path = f"{root}/known_orders", f"{root}/daily", f"{root}/quarantine"

    def batch(df: DataFrame, batch_id: int) -> None:
        bad = df.where(incomplete_order_rule()).withColumn("batch_id", F.lit(batch_id))
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(bad_path)
        new = complete_orders(df).select("order_id", "customer_id", "order_date", "revenue")
        append_new(new, known_path, ["order_id"], "order_date")
        touched = new.select(F.col("order_date").alias("date")).distinct()
        months = touched.select(month_of("date").alias(PART)).distinct()
        known = read_stored(spark, known_path).where(in_partitions_of(months))
        per_customer = known.groupBy(F.col("order_date").alias("date"), "customer_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r")
        )
        daily = (
            per_customer.groupBy("date")
            .agg(
                F.sum("n").cast("long").alias("orders"),
                F.count(F.lit(1)).alias("customers"),
                F.coalesce(F.sum("r"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
            )
            .join(touched, "date", "left_semi")
        )
        upsert(daily, out_path, ["date"], "date")

    run_stream(stream_table(spark, source, "shop_orders", files_per_trigger), batch, ckpt)
    return read_stored(spark, out_path).select("date", "orders", "customers", "revenue")


SUMMARY_COLUMNS = ("date", "campaign_id", "campaign_name", "channel", *SUMMARY_MEASURES)


def stream_campaign_daily_summary(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The daily campaign summary maintained from three streams.

    Spend, session and order rows are tagged with their kind and unioned
    into one stream (one checkpoint, one writer). Each batch adds its new
    rows to per-kind known tables and recomputes the summary rows of the
    (date, campaign_id) keys it touches (NULL campaign included) from
    those tables, with the same operator as the batch mart.
    """
    root, ckpt = state_folder(spark, "campaign_daily_summary", source)
    paths = {k: f"{root}/known_{k}" for k in ("spend", "sessions", "orders")}
    out_path = f"{root}/summary"
    campaigns = read_table(spark, source, "shop_campaigns")
    kinds = {
        "spend": (["date", "channel", "campaign_id", "spend_allocated"], "campaign_spend"),
        "sessions": (["session_id", "session_date", "campaign_id"], "web_sessions"),
        "orders": (
            ["order_id", "customer_id", "order_date", "campaign_id", "first_order_date", "revenue", "gross_profit"],
            "shop_orders",
        ),
    }
    # one typed row shape for the three streams: each kind fills its own
    # columns and leaves the others NULL
    fields = {}
    for cols, table in kinds.values():
        for c in cols:
            fields.setdefault(c, SCHEMAS[table][c].dataType)

    def envelope(df: DataFrame, kind: str, date_col: str) -> DataFrame:
        cols, _ = kinds[kind]
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(date_col).alias("_date"),
            *[(F.col(c) if c in cols else F.lit(None)).cast(t).alias(c) for c, t in fields.items()],
        )

    spend_s = envelope(stream_table(spark, source, "campaign_spend", files_per_trigger), "spend", "date")
    sessions_s = envelope(stream_table(spark, source, "web_sessions", files_per_trigger), "sessions", "session_date")
    orders_raw = stream_table(spark, source, "shop_orders", files_per_trigger).where(~incomplete_order_rule())
    orders_s = envelope(orders_raw, "orders", "order_date")
    schemas = {
        k: T.StructType([T.StructField(c, fields[c]) for c in cols]) for k, (cols, _) in kinds.items()
    }

    def batch(df: DataFrame, batch_id: int) -> None:
        def rows(kind: str) -> DataFrame:
            return df.where(F.col("kind") == kind).select(*kinds[kind][0])

        # campaign_spend is unique on (date, channel, campaign_id) and repeats are copies
        append_new(rows("spend"), paths["spend"], ["date", "channel", "campaign_id"], "date")
        append_new(rows("sessions").where(F.col("campaign_id").isNotNull()), paths["sessions"], ["session_id"], "session_date")
        append_new(rows("orders"), paths["orders"], ["order_id"], "order_date")
        touched = df.where((F.col("kind") != "sessions") | F.col("campaign_id").isNotNull()).select(
            F.col("_date").alias("date"), "campaign_id"
        ).distinct()
        months = touched.select(month_of("date").alias(PART)).distinct()

        def known(kind: str, date_col: str) -> DataFrame:
            k = read_stored(spark, paths[kind])
            if k is None:
                return spark.createDataFrame([], schemas[kind])
            k = k.where(in_partitions_of(months)).drop(PART)
            t = touched.withColumnRenamed("date", "_d").withColumnRenamed("campaign_id", "_c")
            on = (k[date_col] == t["_d"]) & k["campaign_id"].eqNullSafe(t["_c"])
            return k.join(t, on, "left_semi")

        summary = campaign_daily_summary(
            known("spend", "date"), known("sessions", "session_date"), known("orders", "order_date"), campaigns
        )
        upsert(summary, out_path, ["date", "campaign_id"], "date")

    stream = spend_s.unionByName(sessions_s).unionByName(orders_s)
    run_stream(stream, batch, ckpt)
    return read_stored(spark, out_path).select(*SUMMARY_COLUMNS)

