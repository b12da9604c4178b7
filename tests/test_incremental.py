"""Incremental merges: ten batches in file order, one of them merged twice
(a rerun after a stop), end equal to the batch marts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cartwheel.operators.cleaning import clean_orders
from cartwheel.operators.marts import order_line_fact
from cartwheel.operators.segments import customer_segments, order_segments
from cartwheel.plans import incremental
from cartwheel.plans.incremental import merge_customer_segments, merge_order_line_fact
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.tables import ShopTables, table_path
from tests.conftest import rows_of_spark


def batches(spark, source, name, n=10):
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name)).select("*", "_metadata.row_index")
    total = df.count()
    b = F.floor(F.col("row_index") * n / F.lit(total))
    return [df.where(b == i).drop("row_index") for i in range(n)]


def test_fact_merge_with_a_rerun(spark, sf0001):
    state = tempfile.mkdtemp(prefix="cartwheel-inc-")
    t = ShopTables(spark, sf0001)
    ob, lb = batches(spark, sf0001, "shop_orders"), batches(spark, sf0001, "order_lines")
    for i in [0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]:
        out = merge_order_line_fact(spark, state, ob[i], lb[i], t.shop_products, i)
    orders = clean_orders(t.shop_orders)
    want = order_line_fact(t.order_lines, orders, order_segments(orders), t.shop_products)
    assert rows_of_spark(out) == rows_of_spark(want)


def test_segment_merge_with_a_rerun(spark, sf0001):
    state = tempfile.mkdtemp(prefix="cartwheel-inc-")
    t = ShopTables(spark, sf0001)
    ob = batches(spark, sf0001, "shop_orders")
    for i in [0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 9]:
        # customers without orders in the last batch must age with it all the same
        out = merge_customer_segments(spark, state, t.shop_customers, ob[i], "2025-09-30" if i == 9 else "2024-12-31")
    want = customer_segments(t.shop_customers, clean_orders(t.shop_orders))
    assert rows_of_spark(out) == rows_of_spark(want)


def test_a_batch_without_rows_recomputes_nothing(spark, sf0001, tmp_path, monkeypatch):
    t = ShopTables(spark, sf0001)
    orders, lines = t.shop_orders.limit(50), t.order_lines.limit(50)
    segments = merge_customer_segments(spark, f"{tmp_path}/segments", t.shop_customers, orders)
    fact = merge_order_line_fact(spark, f"{tmp_path}/fact", orders, lines, t.shop_products, 0)
    want = rows_of_spark(segments), rows_of_spark(fact)

    def fail(*args):
        raise AssertionError("rows were merged")

    monkeypatch.setattr(incremental, "upsert", fail)
    segments = merge_customer_segments(spark, f"{tmp_path}/segments", t.shop_customers, orders.limit(0))
    fact = merge_order_line_fact(spark, f"{tmp_path}/fact", orders.limit(0), lines.limit(0), t.shop_products, 1)
    assert (rows_of_spark(segments), rows_of_spark(fact)) == want


def test_a_batch_of_lines_is_computed_once(spark, sf0001, tmp_path):
    t, computed = ShopTables(spark, sf0001), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(order_id):
        computed.add(1)
        return order_id

    # Made-up odd rows: an order without an id, one without a customer, lines without an order and lines that come twice.
    none = F.lit(None).cast("long")
    orders = t.shop_orders.limit(100).union(t.shop_orders.limit(1).withColumn("order_id", none))
    orders = orders.union(t.shop_orders.limit(1).withColumns({"order_id": F.lit(-1).cast("long"), "customer_id": none})).checkpoint()
    known = t.order_lines.join(orders, "order_id", "left_semi").select(*t.order_lines.columns)
    lines = known.union(known).union(t.order_lines.limit(5).withColumn("order_id", none)).checkpoint()
    half = F.pmod(F.hash("order_line_id", "product_id"), F.lit(2)) == 0
    merge_order_line_fact(spark, str(tmp_path), orders.limit(40), lines.where(half), t.shop_products, 0)
    rest = lines.where(~half).withColumn("order_id", seen("order_id"))
    got = merge_order_line_fact(spark, str(tmp_path), orders, rest, t.shop_products, 1)
    assert computed.value == lines.where(~half).count()
    clean = clean_orders(orders)
    assert rows_of_spark(got) == rows_of_spark(order_line_fact(lines, clean, order_segments(clean), t.shop_products))
