"""Incremental maintenance of the order-line fact and the customer segments.

A batch of new orders (and order lines) is merged into stored tables:
known inputs are kept once (orders by order_id; lines per batch, so a rerun
of the same batch replaces its own lines instead of adding them twice), and
the output rows of every customer the batch touches are recomputed with the
batch operators and upserted by key. Only partitions with changed rows are
rewritten, so a rerun of a batch after a stop leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import incomplete_order_rule
from cartwheel.operators.marts import FACT_COLUMNS, order_line_fact
from cartwheel.operators.segments import classify_customers, customer_segments, order_segments
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.published import read_stored
from cartwheel.sources.sinks import checkpoint_root
from cartwheel.streaming.tables import append_new, bucket_of, upsert

#: Columns of an order that the fact needs.
HEADER_COLUMNS = ("order_id", "customer_id", "order_date", "city", "state", "country")
FACT_KEYS = ["order_id", "order_line_id", "product_id"]
# Hash buckets of the stored customer segments: a batch rewrites only the
# buckets holding changed customers.
CUSTOMER_BUCKETS = 16
HISTORY_COLUMNS = ("customer_id", "first_order_date", "order_count", "last_order_date")
SEGMENT_COLUMNS = (*HISTORY_COLUMNS, "days_since_last_order", "segment", "recency_bucket")


def add_orders(orders_batch: DataFrame, path: str) -> DataFrame:
    """Add the batch's complete orders to the known orders, each once; return them as they came."""
    new = orders_batch.where(~incomplete_order_rule())
    append_new(new, path, ["order_id"], "order_date")
    return new


def merge_order_line_fact(
    spark: SparkSession,
    state: str,
    orders_batch: DataFrame,
    lines_batch: DataFrame,
    products: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Merge one batch of orders and lines into the fact stored under ``state``.

    Lines of orders not seen yet wait in the known lines and join the fact
    when their order arrives; a back-dated order relabels the later orders
    of its customer, whose fact rows are updated with it. Segments of the
    touched customers are recomputed from their order history (three
    columns), but fact rows are rebuilt only for orders whose label is new
    or changed, or that received lines, so a long history is not re-joined
    to its lines on every batch.
    """
    root = state.rstrip("/")
    orders_path, lines_path, fact_path = f"{root}/known_orders", f"{root}/known_lines", f"{root}/fact"
    stored = read_stored(spark, fact_path)
    if stored is not None and orders_batch.isEmpty() and lines_batch.isEmpty():
        return stored.select(*FACT_COLUMNS)
    new_orders = add_orders(orders_batch, orders_path)
    (
        lines_batch.select(*SCHEMAS["order_lines"].names)
        .withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(lines_path)
    )
    known = read_stored(spark, orders_path).select(*HEADER_COLUMNS)
    known_lines = spark.read.parquet(lines_path)
    # semi- and anti-joins below ignore repeated keys, so no id list is de-duplicated;
    # the batch's lines are read from where they now lie, not from their source again
    line_ids = known_lines.where(F.col("batch_id") == batch_id).select("order_id")
    customers = known.join(line_ids, "order_id", "left_semi").select("customer_id").union(new_orders.select("customer_id"))
    # the touched customers' orders: their labels are recomputed from the
    # whole history, and feed the header join and the line filter
    checkpoint_root(spark)
    history = known.join(customers, "customer_id", "left_semi").checkpoint()
    seg = order_segments(history).checkpoint()
    if stored is None:
        affected = seg.select("order_id")
    else:
        # only orders whose label is new or changed, or that got lines, change
        relabelled = seg.join(stored.select("order_id", "segment"), ["order_id", "segment"], "left_anti")
        affected = relabelled.select("order_id").union(line_ids)
    header = history.join(affected, "order_id", "left_semi")
    lines = known_lines.drop("batch_id").join(affected, "order_id", "left_semi")
    rows = order_line_fact(lines, header, seg, products)
    upsert(rows, fact_path, FACT_KEYS, "date")
    return read_stored(spark, fact_path).select(*FACT_COLUMNS)


def merge_customer_segments(
    spark: SparkSession,
    state: str,
    customers: DataFrame,
    orders_batch: DataFrame,
    as_of: str | dt.date = "2025-09-30",
) -> DataFrame:
    """Merge one batch of orders into the customer segments stored under
    ``state``: one current row per customer, upserted by customer_id.

    Only the order history is stored. Segments and ages follow from it and
    ``as_of`` on reading, so customers without new orders age too."""
    root = state.rstrip("/")
    orders_path, out_path = f"{root}/known_orders", f"{root}/customer_segments"
    if read_stored(spark, out_path) is None or not orders_batch.isEmpty():
        new_orders = add_orders(orders_batch, orders_path)
        # Lists of customers are shuffled, not broadcast: each batch would send them through Spark's driver.
        touched = new_orders.select("customer_id").distinct().hint("merge")
        history = read_stored(spark, orders_path).select("customer_id", "order_date").join(touched, "customer_id", "left_semi")
        rows = customer_segments(customers.hint("merge"), history, as_of).select(*HISTORY_COLUMNS)
        upsert(rows, out_path, ["customer_id"], bucket_of("customer_id", CUSTOMER_BUCKETS))
    stored = classify_customers(read_stored(spark, out_path).select(*HISTORY_COLUMNS), as_of)
    return stored.withColumn("days_since_last_order", F.col("days_since_last_order").cast("int")).select(*SEGMENT_COLUMNS)
