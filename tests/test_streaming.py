"""Streaming jobs: fed in several micro-batches, their final tables equal the
batch jobs over the whole tables, and a rerun changes nothing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import clean_orders, distinct_sessions
from cartwheel.operators.marts import campaign_daily_summary, sessions_daily
from cartwheel.operators.segments import order_segments
from cartwheel.sources.tables import ShopTables
from cartwheel.streaming import jobs
from cartwheel.streaming.jobs import run_stream
from cartwheel.streaming.tables import stream_table
from tests.conftest import rows_of_spark

STREAMED = ("shop_orders", "web_sessions", "campaign_spend")
STATIC = ("shop_campaigns",)


@pytest.fixture(scope="module")
def split_source(sf0001):
    """The small tables with each streamed table cut, in file order, into
    five files whose modification times follow that order."""
    folder = tempfile.mkdtemp(prefix="cartwheel-stream-src-")
    for name in STREAMED:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        os.makedirs(f"{folder}/{name}.parquet")
        step = -(-table.num_rows // 5)
        for i in range(5):
            part = f"{folder}/{name}.parquet/part-{i:03d}.parquet"
            pq.write_table(table.slice(i * step, step), part)
            os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))
    for name in STATIC:
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), f"{folder}/{name}.parquet")
    return folder


def same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_stream_order_segments(spark, split_source, sf0001):
    got = jobs.stream_order_segments(spark, split_source, files_per_trigger=1)
    want = order_segments(clean_orders(ShopTables(spark, sf0001).shop_orders))
    same(got, want)
    same(jobs.stream_order_segments(spark, split_source, files_per_trigger=1), want)


def test_a_backlog_in_one_batch_gives_the_same_table(spark, sf0001, tmp_path):
    os.makedirs(tmp_path / "shop_orders.parquet")
    table = pq.read_table(f"{sf0001}/shop_orders.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(half), tmp_path / "shop_orders.parquet/a.parquet")
    pq.write_table(table.slice(0, half), tmp_path / "shop_orders.parquet/b.parquet")
    want = order_segments(clean_orders(ShopTables(spark, sf0001).shop_orders))
    same(jobs.stream_order_segments(spark, str(tmp_path)), want)


def test_stream_session_dedupe(spark, split_source, sf0001):
    got = jobs.stream_session_dedupe(spark, split_source, files_per_trigger=1)
    same(got, distinct_sessions(ShopTables(spark, sf0001).web_sessions))


def test_stream_campaign_sessions_daily(spark, split_source, sf0001):
    got = jobs.stream_campaign_sessions_daily(spark, split_source, files_per_trigger=1)
    same(got, sessions_daily(ShopTables(spark, sf0001).web_sessions))


def test_stream_daily_sales(spark, split_source, sf0001):
    from pyspark.sql import functions as F

    got = jobs.stream_daily_sales(spark, split_source, files_per_trigger=1)
    o = clean_orders(ShopTables(spark, sf0001).shop_orders)
    want = o.groupBy(F.col("order_date").alias("date")).agg(
        F.count("*").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    same(got, want)


def test_stream_campaign_daily_summary(spark, split_source, sf0001):
    t = ShopTables(spark, sf0001)
    want = campaign_daily_summary(t.campaign_spend, t.web_sessions, clean_orders(t.shop_orders), t.shop_campaigns)
    same(jobs.stream_campaign_daily_summary(spark, split_source, files_per_trigger=1), want)
    same(jobs.stream_campaign_daily_summary(spark, split_source, files_per_trigger=1), want)


def test_stop_and_restart_neither_loses_nor_repeats(spark, sf0001):
    """Files arrive in two deliveries with a stop in between; the second run
    resumes from the checkpoint and the final tables equal the batch jobs."""
    import shutil

    full = tempfile.mkdtemp(prefix="cartwheel-stream-full-")
    live = tempfile.mkdtemp(prefix="cartwheel-stream-live-")
    for name in ("shop_orders", "web_sessions", "campaign_spend"):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        os.makedirs(f"{full}/{name}.parquet")
        os.makedirs(f"{live}/{name}.parquet")
        step = -(-table.num_rows // 5)
        for i in range(5):
            pq.write_table(table.slice(i * step, step), f"{full}/{name}.parquet/part-{i:03d}.parquet")
    pq.write_table(pq.read_table(f"{sf0001}/shop_campaigns.parquet"), f"{live}/shop_campaigns.parquet")

    def deliver(parts):
        for name in ("shop_orders", "web_sessions", "campaign_spend"):
            for i in parts:
                dst = f"{live}/{name}.parquet/part-{i:03d}.parquet"
                shutil.copyfile(f"{full}/{name}.parquet/part-{i:03d}.parquet", dst)
                os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))

    t = ShopTables(spark, sf0001)
    deliver([0, 1])
    jobs.stream_order_segments(spark, live, files_per_trigger=1)
    jobs.stream_campaign_daily_summary(spark, live, files_per_trigger=1)
    deliver([2, 3, 4])
    same(jobs.stream_order_segments(spark, live, files_per_trigger=1), order_segments(clean_orders(t.shop_orders)))
    want = campaign_daily_summary(t.campaign_spend, t.web_sessions, clean_orders(t.shop_orders), t.shop_campaigns)
    same(jobs.stream_campaign_daily_summary(spark, live, files_per_trigger=1), want)


def test_a_stream_reads_each_file_once(spark, tmp_path):
    rows = spark.range(40).select(F.col("id").alias("session_id"), F.lit("2024-01-05").cast("date").alias("session_date"))
    rows.repartition(4).write.parquet(f"{tmp_path}/folder/web_sessions.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_path}/made")
    (tmp_path / "file").mkdir()
    (tmp_path / "file/web_sessions.parquet").write_bytes(next((tmp_path / "made").glob("part-*.parquet")).read_bytes())
    for kind in ("folder", "file"):
        read = []
        stream = stream_table(spark, f"{tmp_path}/{kind}", "web_sessions")
        run_stream(stream, lambda df, batch_id: read.append(df.count()), f"{tmp_path}/progress/{kind}")
        assert sum(read) == 40
