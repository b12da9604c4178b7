"""Invariants the reports must keep, on regular and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import clean_orders, dedupe_order_lines, dedupe_sessions
from cartwheel.plans import marts as pm
from cartwheel.plans import quality as pq
from cartwheel.plans import reports as pr
from cartwheel.sources.tables import ShopTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_summary_revenue_equals_header_revenue(spark, source):
    r = pr.run_mart_revenue_reconciliation(spark, source)
    assert r.where(F.col("summary_revenue") != F.col("header_revenue")).count() == 0


def test_performance_new_within_acquire_orders(spark, source):
    d = pr.run_new_customer_definitions(spark, source)
    assert d.where(F.col("performance_new") > F.col("acquire_orders")).count() == 0


def test_shares_sum_to_one(spark, source):
    mix = pr.run_segment_mix_monthly(spark, source).groupBy("month").agg(F.sum("order_share").alias("s"))
    assert mix.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    share = pr.run_channel_revenue_share(spark, source).agg(F.sum("revenue_share")).collect()[0][0]
    assert abs(share - 1) < 1e-9
    profit = pr.run_state_category_profit_mix(spark, source).groupBy("state").agg(F.sum("profit_share").alias("s"))
    assert profit.where(F.col("s").isNotNull() & (F.abs(F.col("s") - 1) > 1e-9)).count() == 0


def test_geo_levels_agree(spark, source):
    g = pr.run_attribution_by_geo(spark, source).groupBy("level").agg(
        F.sum("orders").alias("o"), F.sum("revenue").alias("r"), F.sum("gross_profit").alias("p")
    )
    assert g.select("o", "r", "p").distinct().count() == 1
    assert g.count() == 4


def test_attribution_outcomes_add_up(spark, source):
    t = pr.run_attribution_vs_order_tag(spark, source)
    assert t.where(F.col("same_campaign") + F.col("other_campaign") + F.col("unattributed") != F.col("orders")).count() == 0
    assert t.where(F.col("campaign_id").isNull() & (F.col("same_campaign") != 0)).count() == 0
    assert t.agg(F.sum("orders")).collect()[0][0] == clean_orders(ShopTables(spark, source).shop_orders).count()


def test_wider_window_never_removes_a_touch(spark, source):
    a7 = pr.run_last_touch_attribution(spark, source, window_days=7).select("order_id", F.col("session_id").alias("s7"))
    a30 = pr.run_last_touch_attribution(spark, source, window_days=30).select("order_id", F.col("session_id").alias("s30"))
    assert a7.join(a30, "order_id").where(F.col("s7").isNotNull() & F.col("s30").isNull()).count() == 0


def test_snapshot_counts_match_buyers_known_by_then(spark, source):
    snaps = pr.run_customer_segment_snapshots(spark, source).groupBy("snapshot_date").agg(F.sum("customers").alias("n"))
    t = ShopTables(spark, source)
    buyers = clean_orders(t.shop_orders).join(t.shop_customers.select("customer_id"), "customer_id", "left_semi")
    first = buyers.groupBy("customer_id").agg(F.min("order_date").alias("f"))
    for row in snaps.orderBy("snapshot_date").collect()[::7]:
        assert row.n == first.where(F.col("f") <= row.snapshot_date).count()


def test_cohort_offset_zero_is_everyone(spark, source):
    c = pr.run_cohort_retention(spark, source)
    assert c.where((F.col("month_offset") == 0) & (F.col("retention") != 1.0)).count() == 0


def test_dedupes_are_idempotent_subsets(spark, source):
    t = ShopTables(spark, source)
    s1 = dedupe_sessions(t.web_sessions)
    assert s1.exceptAll(t.web_sessions).count() == 0
    assert dedupe_sessions(s1).exceptAll(s1).count() == 0 and s1.count() == dedupe_sessions(s1).count()
    l1 = dedupe_order_lines(t.order_lines)
    assert l1.exceptAll(t.order_lines).count() == 0
    assert dedupe_order_lines(l1).count() == l1.count()


def test_primary_key_counts_are_consistent(spark, source):
    for r in pq.run_check_primary_keys(spark, source).collect():
        assert r.duplicate_keys <= r.excess_rows <= r.checked
        assert r.null_keys <= r.checked


def test_build_counts_agree(spark, source):
    c = {r.mart: r.row_count for r in pm.run_build_reporting_marts(spark, source).collect()}
    assert c["order_segments"] == c["campaign_orders"]
