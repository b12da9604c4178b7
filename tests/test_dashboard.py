"""The dashboard's subtotals and product recommendations, against plain loops."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.dashboard import check_subset_totals, sales_cube
from cartwheel.operators.recommendations import product_recommendations
from cartwheel.plans import reports as pr
from cartwheel.sources.published import read_stored
from cartwheel.sources.tables import ShopTables

FACT = (
    "order_id long, customer_id long, date date, category string, state string, segment string, "
    "units long, line_revenue decimal(38,2), line_gross_profit decimal(38,2)"
)


def test_subtotals_equal_a_plain_count(spark):
    day = dt.date
    rows = [
        (1, 7, day(2025, 1, 3), "Audio ", " ny", "Acquire", 1, Decimal(10), None),
        (1, 7, day(2025, 1, 3), "audio", " ny", "Acquire", 2, None, Decimal(1)),
        (1, 7, day(2025, 1, 3), "tv", " ny", "Acquire", 1, Decimal(5), Decimal(2)),
        (2, 7, day(2025, 1, 31), "TV\t", "NY", "Engage", 1, Decimal(7), Decimal(-2)),
        (3, 8, day(2025, 2, 1), None, "", "Acquire", 4, Decimal(1), Decimal(1)),
        (4, 9, day(2025, 2, 1), " ", None, "Acquire", 4, Decimal(2), Decimal(1)),
    ]
    want = {}
    for order, customer, date, category, state, segment, units, revenue, profit in rows:
        values = (date.replace(day=1), (category or "").strip().lower() or "unknown", (state or "").strip().upper() or "unknown", segment)
        for shown in product((True, False), repeat=4):
            row = want.setdefault(tuple(v if s else None for v, s in zip(values, shown)), [0, 0, 0, set(), set()])
            row[:3] = row[0] + (revenue or 0), row[1] + (profit or 0), row[2] + units
            row[3].add(order), row[4].add(customer)
    cube = sales_cube(spark.createDataFrame(rows, FACT))
    got = [tuple(r) for r in cube.collect()]
    assert len(got) == len(want) and {r[:4]: r[4:] for r in got} == {k: (*v[:3], len(v[3]), len(v[4])) for k, v in want.items()}
    check_subset_totals(cube)
    with pytest.raises(ValueError):
        check_subset_totals(cube.where("category IS NULL OR category <> 'tv'"))
    check_subset_totals(sales_cube(spark.createDataFrame([], FACT)))


def test_extract_that_fails_its_check_leaves_the_last_one(spark, sf0001, tmp_path, monkeypatch):
    output = str(tmp_path / "extract")
    first = pr.dashboard_extract(spark, sf0001, output)
    total = pr._fact(ShopTables(spark, sf0001)).agg(F.sum("line_revenue"), F.sum("units"), F.count_distinct("order_id"), F.count_distinct("customer_id")).first()
    everything = first.where("coalesce(string(month), category, state, segment) IS NULL")
    assert tuple(everything.select("revenue", "units", "orders", "customers").first()) == tuple(total)
    monkeypatch.setattr(pr, "sales_cube", lambda fact: sales_cube(fact).where("month IS NULL OR month > '2023-06-01'"))
    with pytest.raises(ValueError):
        pr.dashboard_extract(spark, sf0001, output)
    assert read_stored(spark, output).count() == first.count()


def test_recommendations_follow_what_similar_customers_bought(spark):
    day = dt.date(2025, 1, 1)
    # Buyers of 1 also buy 2, and buyers of 3 also buy 4; 5 sells best and 9 isn't in the catalogue.
    rows = [(c, p, day) for c in range(100) for p in ((1, 2) if c % 2 else (3, 4))] + [(c, 5, day) for c in range(60)]
    rows += [(200, 1, day), (201, 3, day), (202, 9, day), (203, 2, dt.date(2025, 7, 1))] + [(204, p, day) for p in (1, 2, 3, 4, 5)]
    fact = spark.createDataFrame(rows + rows[:9], "customer_id long, product_id long, date date")
    products = spark.createDataFrame([(p,) for p in range(1, 9)], "product_id long")
    got = {}
    for r in product_recommendations(fact, products, k=3).orderBy("rank").collect():
        got.setdefault(r.customer_id, []).append(r.product_id)
    assert got[200][0] == 2 and got[201][0] == 4
    assert got[202] == [5, 1, 3] and got[1] == [3, 4]
    assert not {203, 204} & set(got)


def test_recommendations_hit_as_often_as_the_best_sellers(spark, sf001):
    fact = pr._fact(ShopTables(spark, sf001)).toPandas()
    got = pr.run_product_recommendations(spark, sf001).toPandas()
    early, late = fact[fact.date <= dt.date(2025, 6, 30)], fact[(fact.date > dt.date(2025, 6, 30)) & (fact.date <= dt.date(2025, 9, 30))]
    known = {r[0] for r in ShopTables(spark, sf001).shop_products.select("product_id").collect()}
    best = early[early.product_id.isin(known)].groupby("product_id").order_id.nunique().reset_index().sort_values(["order_id", "product_id"], ascending=[False, True]).product_id.tolist()
    had, bought = early.groupby("customer_id").product_id.agg(set), set(zip(late.customer_id, late.product_id))
    assert not got.duplicated(["customer_id", "product_id"]).any() and got.groupby("customer_id")["rank"].max().to_dict() == {c: min(10, len(set(best) - own)) for c, own in had.items()}
    assert all(p not in had[c] for c, p in zip(got.customer_id, got.product_id))
    baseline = sum((c, p) in bought for c, own in had.items() for p in [p for p in best if p not in own][:10])
    hits = sum(pair in bought for pair in zip(got.customer_id, got.product_id))
    assert hits >= 0.9 * baseline, (hits, baseline)


def shuffles_above(df, step: str) -> list[str]:
    """Shuffles that a step's rows go through afterwards."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-*(0123456789)")) for line in lines]
    at = next((i for i, line in enumerate(lines) if line.lstrip(" :+-*(0123456789)").startswith(step)), len(lines) - 1)
    found, depth = [], depths[at]
    for i in range(at - 1, -1, -1):
        if depths[i] < depth:
            depth = depths[i]
            found += [lines[i]] if "Exchange hashpartitioning" in lines[i] else []
    return found


def test_customers_rows_for_all_subsets_are_not_shuffled(spark):
    above = shuffles_above(sales_cube(spark.createDataFrame([], FACT)), "Generate")
    assert len(above) == 1 and "customer_id" not in above[0]


def test_orders_are_counted_where_the_fact_joins_them(spark, monkeypatch):
    lines, found = spark.createDataFrame([], FACT), []
    frame = type(lines)
    real = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **b: found.append(shuffles_above(df, "SortMergeJoin")) or real(df, *a, **b))
    sales_cube(lines.drop("state").hint("merge").join(lines.select("order_id", "state"), "order_id"))
    assert found == [[]]


def test_odd_customers_and_orders_count_as_before(spark):
    day = dt.date(2025, 1, 3)
    # Made-up odd rows: one without a customer, one without an order or a date, and an order of two customers.
    rows = [(1, None, day), (None, 7, None), (2, 7, day), (2, 8, day), (2, 8, day)]
    made = spark.createDataFrame([(*r, "tv", "NY", "Engage", 1, Decimal(2), None) for r in rows], FACT)
    everything = sales_cube(made).where("coalesce(category, state, segment) IS NULL").collect()
    # All dates, January and rows without a date
    got = sorted((str(r.month), r.revenue, r.gross_profit, r.units, r.orders, r.customers) for r in everything)
    assert got == [("2025-01-01", 8, 0, 4, 2, 2), ("None", 2, 0, 1, 1, 1), ("None", 10, 0, 5, 3, 2)]


def test_candidates_are_not_shuffled(spark):
    fact = spark.createDataFrame([(1, 2, dt.date(2025, 1, 1))], "customer_id long, product_id long, date date")
    assert not shuffles_above(product_recommendations(fact, fact.select("product_id")), "Union")
