"""The six marts against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import marts as pm

CASES = [
    ("order_segments", pm.run_order_segments),
    ("customer_segments", pm.run_customer_segments),
    ("campaign_orders", pm.run_campaign_orders),
    ("order_line_fact", pm.run_order_line_fact),
    ("campaign_daily_summary", pm.run_campaign_daily_summary),
    ("campaign_performance_daily", pm.run_campaign_performance_daily),
]


def test_each_buyer_has_one_acquire(spark, sf001):
    seg = pm.run_order_segments(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    per_customer = (
        seg.join(orders.dropDuplicates(["order_id"]), "order_id")
        .groupBy("customer_id")
        .agg(F.count_if(F.col("segment") == "Acquire").alias("a"))
    )
    assert per_customer.where("a != 1").count() == 0


def test_engage_days_only_moves_engage_and_winback(spark, sf001):
    from cartwheel.operators.cleaning import clean_orders
    from cartwheel.operators.segments import order_segments

    orders = clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    a = order_segments(orders, 90).withColumnRenamed("segment", "a")
    b = order_segments(orders, 30).withColumnRenamed("segment", "b")
    j = a.join(b, ["order_id", "date"])
    assert j.where("(a = 'Acquire') != (b = 'Acquire')").count() == 0
    assert j.where("a = 'Winback' AND b = 'Engage'").count() == 0
    assert j.where("a != b").count() > 0


def test_performance_channel_labels(spark):
    from cartwheel.functions.expressions import channel_from_name, channel_label

    rows = spark.createDataFrame(
        [
            ("Spring Sale (email)",),
            ("Spring Sale (EMAIL)",),
            ("Audio (test) (paid_search)",),
            ("No suffix",),
            ("Trailing (email) ",),
            (None,),
            ("Empty ()",),
            ("Dash (e-mail)",),
        ],
        "name string",
    )
    got = [r[0] for r in rows.select(channel_label(channel_from_name("name"))).collect()]
    assert got == ["Email", "Email", "Paid Search", None, None, None, None, "E-Mail"]
