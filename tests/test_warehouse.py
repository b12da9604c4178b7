"""The nightly refresh: laws of its marts, and what happens when it stops or a check fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.segments import order_segments
from cartwheel.plans import marts as pm
from cartwheel.sources.published import read_stored
from cartwheel.sources.schemas import RAW_TABLES
from cartwheel.sources.tables import ShopTables, read_table
from tests.conftest import rows_of_spark


def test_marts_are_published_together_or_not_at_all(spark, sf0001, tmp_path, monkeypatch):
    raw = {t: read_table(spark, sf0001, t) for t in RAW_TABLES}
    messy = raw | {
        "shop_orders": raw["shop_orders"].union(raw["shop_orders"]).withColumn("city", F.upper(F.concat(F.lit("  "), "city"))),
        "web_sessions": raw["web_sessions"].union(raw["web_sessions"].limit(50)),
        "order_lines": raw["order_lines"].union(raw["order_lines"]),
    }
    source, output = str(tmp_path / "raw"), str(tmp_path / "out")
    for name, rows in messy.items():
        rows.write.parquet(f"{source}/{name}.parquet")

    first = {r.mart: (r.row_count, r.revenue) for r in pm.refresh_clean_warehouse(spark, sf0001, output).collect()}
    assert list(first) == list(pm.MART_ORDER)
    assert first["order_segments"][0] == first["campaign_orders"][0]
    assert first["campaign_orders"][1] == first["campaign_daily_summary"][1]
    assert first["order_segments"][1] is first["customer_segments"][1] is None

    def published():
        return {m: read_stored(spark, f"{output}/marts/{m}") for m in pm.MART_ORDER}

    before = {m: rows_of_spark(rows) for m, rows in published().items()}
    assert {m: len(rows) for m, rows in before.items()} == {m: n for m, (n, _) in first.items()}

    real = pm.marts.campaign_performance_daily
    with monkeypatch.context() as m:
        # The last mart gets every row twice, and so its check fails.
        m.setattr(pm.marts, "campaign_performance_daily", lambda *a: (rows := real(*a)).union(rows))
        m.setattr(pm.marts, "campaign_orders", lambda orders: before_orders.limit(1))
        before_orders = published()["campaign_orders"]
        with pytest.raises(ValueError, match="campaign_performance_daily"):
            pm.refresh_clean_warehouse(spark, sf0001, output)
    assert {m: rows_of_spark(rows) for m, rows in published().items()} == before

    second = {r.mart: (r.row_count, r.revenue) for r in pm.refresh_clean_warehouse(spark, source, output).collect()}
    assert second == first


def test_campaign_marts_share_one_count_of_the_sessions(spark, sf0001, tmp_path, monkeypatch):
    t = ShopTables(spark, sf0001)
    orders, seen = pm.cleaned_orders(t), []
    undated = t.web_sessions.withColumn("session_date", F.lit(None).cast("date"))
    tables = t.all() | {"web_sessions": t.web_sessions.union(t.web_sessions).union(undated)}
    for name in ("campaign_daily_summary", "campaign_performance_daily"):
        real = getattr(pm.marts, name)
        monkeypatch.setattr(pm.marts, name, lambda spend, visits, *rest, real=real: seen.append(visits) or real(spend, visits, *rest))
    written = pm.write_marts(tables, orders, str(tmp_path), pm.AS_OF, pm.SegmentDays())[1]
    monkeypatch.undo()
    assert seen[0] is seen[1] and "web_sessions" not in seen[0]._jdf.queryExecution().toString()  # read no more
    spend, sessions, lines, campaigns = (tables[n] for n in ("campaign_spend", "web_sessions", "order_lines", "shop_campaigns"))
    summary = pm.marts.campaign_daily_summary(spend, sessions, orders, campaigns)
    performance = pm.marts.campaign_performance_daily(spend, sessions, orders, lines, order_segments(orders), campaigns)
    assert rows_of_spark(written["campaign_daily_summary"]) == rows_of_spark(summary)
    assert rows_of_spark(written["campaign_performance_daily"]) == rows_of_spark(performance)


def test_fact_by_date_is_sorted_and_shuffles_no_product_texts(spark, sf0001):
    t = ShopTables(spark, sf0001)
    orders = pm.cleaned_orders(t)
    plain, by_date = (
        pm.marts.order_line_fact(t.order_lines, orders, order_segments(orders), t.shop_products, by_date=b) for b in (False, True)
    )
    rows = [(r.date, r.order_id) for r in by_date.collect()]
    assert rows == sorted(rows) and rows_of_spark(by_date) == rows_of_spark(plain)
    plan = by_date._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("BroadcastHashJoin") < plan.index("rangepartitioning")
