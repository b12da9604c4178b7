"""Reports on a few rows, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.operators import reports as rp
from cartwheel.operators.cleaning import normalize_city
from cartwheel.plans import reports as pr

FACT = "date date, order_id long, product_id long, category string, state string, customer_id long, line_revenue decimal(12,2), line_gross_profit decimal(12,2)"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        ("2023-12-31", 1, 1, "Tv", "CA", 1, 1000, 100),  # the day before the prior period
        ("2024-01-01", 2, 1, "Tv", "CA", 1, 10, 1),  # its first day
        ("2024-02-28", 3, 2, "Tv", "NY", 2, 20, 2),  # its last: 28 February 2025 a year earlier
        ("2024-02-29", 4, 2, "Tv", "NY", 2, 500, 50),  # outside
        ("2025-01-01", 5, 1, "Tv", "CA", 1, 30, 3),
        ("2025-02-28", 6, 2, "Tv", "NY", 2, 30, 6),
        ("2025-02-28", 6, 3, None, "NY", 2, 5, 1),
        ("2025-03-01", 7, 1, "Tv", "CA", 1, 700, 70),  # after the current period
    ]
    return spark.createDataFrame([(day(r[0]), *r[1:6], Decimal(r[6]), Decimal(r[7])) for r in rows], FACT)


def test_sales_ytd(fact):
    r = rp.sales_ytd(fact, "2025-02-28").first()
    assert (r.revenue, r.prior_revenue, r.gross_profit, r.orders, r.prior_orders) == (65, 30, 10, 2, 2)
    assert r.aov == 32.5 and r.revenue_growth == pytest.approx(35 / 30)
    zero = rp.sales_ytd(fact, "2023-12-31").first()
    assert zero.revenue == 1000 and zero.prior_revenue == 0 and zero.revenue_growth is None


def test_top_products_break_ties_by_id_and_keep_a_null_category(spark, fact):
    products = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "product_id long, product_name string")
    got = rp.top_products_by_category(fact, products, "2025-02-28", k=1).collect()
    assert {(r.category, r["rank"], r.product_name, int(r.revenue), int(r.prior_revenue)) for r in got} == {
        ("Tv", 1, "one", 30, 10),
        (None, 1, "three", 5, 0),
    }


def test_category_rolling_12m(fact):
    got = {(r.category, r.month): (int(r.revenue), int(r.revenue_12m)) for r in rp.category_rolling_12m(fact, "2025-02-28").collect()}
    assert len(got) == 24
    assert got["Tv", day("2025-02-01")] == (30, 60)  # February 2024 has just left the twelve months
    assert got["Tv", day("2025-01-01")] == (30, 550)
    assert got["Tv", day("2024-03-01")] == (0, 1530)
    assert got[None, day("2025-02-01")] == (5, 5)


def test_category_cross_sell(spark):
    rows = [(1, "Laptops ", "2024-01-01"), (1, "tablets", "2024-01-02"), (1, "laptops", "2024-03-01"), (2, "LAPTOPS", "2024-01-01"), (2, "Tablets", "2024-01-01"), (3, " ", "2024-01-01"), (3, None, "2024-01-02")]
    fact = spark.createDataFrame([(c, k, day(d)) for c, k, d in rows], "customer_id long, category string, date date")
    assert [tuple(r) for r in rp.category_cross_sell(fact).collect()] == [("laptops", "tablets", 1, 2, 0.5)]


def test_money_reports_need_no_order_history(spark, sf0001):
    for report in (pr.run_sales_ytd, pr.run_top_products_by_category, pr.run_category_rolling_12m, pr.run_regional_index, pr.run_product_ytd):
        plan = report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftAnti" not in plan and "LogicalRDD" not in plan
        assert plan.count("list_price") <= plan.count("Relation") and plan.count("Relation [order_id") <= 2, plan


def test_city_names_stay_the_same_on_a_second_pass(spark):
    df = spark.createDataFrame([("İZMİR",), ("  new   YORK",), ("saint-étienne",)], "city string")
    once = df.select(normalize_city("city").alias("city"))
    assert [r.city for r in once.collect()] == ["İzmir", "New York", "Saint-Étienne"]
    assert once.select(normalize_city("city").alias("city")).collect() == once.collect()
