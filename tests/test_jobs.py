"""Table-building jobs: full mart refresh, cleaning, typed loads, clustered
writes, quality history and spend reconciliation."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators import cleaning, marts, quality
from cartwheel.operators.segments import customer_segments, order_segments
from cartwheel.plans import marts as pm
from cartwheel.plans import quality as pq
from cartwheel.sources.schemas import RAW_TABLES, SCHEMAS
from cartwheel.sources.sinks import output_path
from cartwheel.sources.published import read_stored
from cartwheel.sources.tables import ShopTables, read_table
from tests.conftest import rows_of_spark


def counts_of(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_build_reporting_marts_is_complete_and_repeatable(spark, sf0001, tmp_path):
    out = str(tmp_path / "marts")
    first = counts_of(pm.build_reporting_marts(spark, sf0001, out), "mart", "row_count")
    assert list(first) == list(pm.MART_ORDER)
    assert first["order_segments"] == first["campaign_orders"]
    t = ShopTables(spark, sf0001)
    orders = cleaning.clean_orders(t.shop_orders)
    seg = order_segments(orders)
    expected = {
        "order_segments": seg,
        "customer_segments": customer_segments(t.shop_customers, orders),
        "order_line_fact": marts.order_line_fact(t.order_lines, orders, seg, t.shop_products),
        "campaign_performance_daily": marts.campaign_performance_daily(
            t.campaign_spend, t.web_sessions, orders, t.order_lines, seg, t.shop_campaigns
        ),
    }
    for name, want in expected.items():
        assert rows_of_spark(read_stored(spark, f"{out}/{name}")) == rows_of_spark(want)
    second = counts_of(pm.build_reporting_marts(spark, sf0001, out), "mart", "row_count")
    assert second == first


def test_clean_raw_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "clean")
    c = {r.table_name: r for r in pq.clean_raw_tables(spark, sf0001, out).collect()}
    for r in c.values():
        assert r.rows_out + r.rows_quarantined <= r.rows_in
    orders = read_stored(spark, f"{out}/shop_orders")
    assert orders.count() == orders.select("order_id").distinct().count() == c["shop_orders"].rows_out
    assert orders.where("customer_id IS NULL OR order_date IS NULL").count() == 0
    assert orders.where(F.col("city") != F.trim("city")).count() == 0
    bad = read_stored(spark, f"{out}/shop_orders_quarantine")
    assert bad.count() == c["shop_orders"].rows_quarantined
    assert bad.where(F.col("failed_rule").isNull()).count() == 0
    before = rows_of_spark(orders)
    pq.clean_raw_tables(spark, sf0001, out)
    assert rows_of_spark(read_stored(spark, f"{out}/shop_orders")) == before


def test_load_raw_tables_quarantines_and_types(spark, sf0001, tmp_path):
    import os

    odd = os.path.join(os.path.dirname(sf0001), "odd")
    out = str(tmp_path / "raw")
    loads = {r.table_name: r for r in pq.load_raw_tables(spark, odd, out).collect()}
    assert set(loads) == set(RAW_TABLES)
    for name, r in loads.items():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined == read_table(spark, odd, name).count()
        loaded = read_stored(spark, f"{out}/{name}")
        assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in SCHEMAS[name]]
    orders_bad = read_stored(spark, f"{out}/_quarantine/shop_orders")
    assert orders_bad.count() == loads["shop_orders"].rows_quarantined > 0
    assert orders_bad.where(F.col("quarantine_reason").isNull()).count() == 0
    again = {r.table_name: r.rows_loaded for r in pq.load_raw_tables(spark, odd, out).collect()}
    assert again == {n: r.rows_loaded for n, r in loads.items()}


def test_clustered_fact_write(spark, sf0001):
    got = pm.run_clustered_fact_write(spark, sf0001, buckets=4)
    t = ShopTables(spark, sf0001)
    assert rows_of_spark(got) == rows_of_spark(pm.order_line_fact_of(t))
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED order_line_fact_clustered").collect()}
    assert info["Num Buckets"] == "4"
    assert "product_id" in info["Bucket Columns"]
    assert "customer_id" in info["Sort Columns"] and "date" in info["Sort Columns"]


def test_quality_history_appends(spark, sf0001):
    a = pq.run_data_quality_summary(spark, sf0001)
    b = pq.run_data_quality_summary(spark, sf0001)
    assert rows_of_spark(a) == rows_of_spark(b)
    history = spark.read.parquet(output_path(spark, "data_quality_history"))
    assert history.select("run_id").distinct().count() >= 2
    assert history.count() >= 2 * a.count()


def test_unassigned_spend_adds_up(spark, sf0001):
    r = pq.run_reconcile_unassigned_spend(spark, sf0001)
    bad = r.where(F.col("spend").isNotNull() & (F.col("spend_allocated") + F.col("spend_unassigned") != F.col("spend")))
    assert bad.count() == 0
    assert r.count() == read_table(spark, sf0001, "channel_spend").count()


def test_command_line_builds_marts(spark, sf0001, tmp_path, capsys):
    from cartwheel.__main__ import main

    main(["build-marts", "--source", sf0001, "--output", str(tmp_path / "cli"), "--as-of", "2025-09-30"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert list(printed) == list(pm.MART_ORDER)
    assert int(printed["order_segments"]) == read_stored(spark, str(tmp_path / "cli" / "order_segments")).count()


def scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_data_checks_read_each_table_few_times(spark, sf0001):
    tables = ShopTables(spark, sf0001).all()
    assert scans(quality.check_non_negative_money(tables)) == 5
    assert scans(quality.check_foreign_keys(tables)) == 18  # both tables of nine rules
    assert scans(quality.data_quality_summary(tables)) <= 34
