"""Baskets, demand, markdowns, shifts in sales and place aliases, on planted cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from cartwheel.operators.cleaning import normalize_locations
from cartwheel.operators.products import markdown_effect, product_affinity_pairs
from cartwheel.operators.shifts import find_shifts, sales_shift_alerts
from cartwheel.plans import reports as pr


def test_a_very_large_order_keeps_all_its_pairs(spark):
    fact = spark.range(1_500).select(F.lit(1).alias("order_id"), F.col("id").alias("product_id")).union(spark.createDataFrame([(2, 3), (2, 4), (3, 4)], "order_id int, product_id long"))
    pairs = product_affinity_pairs(fact.union(fact), basket_part=200)
    assert pairs.agg(F.count("*"), F.sum("orders")).first() == (1_500 * 1_499 // 2, 1_500 * 1_499 // 2 + 1)
    assert tuple(pairs.where("orders > 1").first()) == (3, 4, 2, 2 / 3, 2 * 3 / (2 * 3))


def test_demand_forecast_beats_the_last_quarter(spark, sf001):
    fact = pr._fact(pr.ShopTables(spark, sf001)).toPandas()
    fact["month"] = pd.to_datetime(fact.date).dt.to_period("M").dt.to_timestamp().dt.date
    units = fact.groupby(["product_id", "month"]).units.sum()
    got = pr.run_product_demand_forecast(spark, sf001).toPandas()
    known = set(fact.product_id[fact.date <= dt.date(2025, 6, 30)])
    assert len(got) == 3 * len(known) and set(got.product_id) == known and (got.forecast >= 0).all()
    actual = [units.get(k, 0) for k in zip(got.product_id, got.month)]
    quarter = units[[m in (dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)) for m in units.index.get_level_values(1)]].groupby("product_id").sum() / 3
    error = lambda forecast: ((forecast - actual) ** 2).mean() ** 0.5
    assert error(got.forecast) <= error(got.product_id.map(quarter).fillna(0))


def test_planted_markdown_effects_are_found(spark):
    start = dt.date(2025, 3, 1)
    # Everyone's sales double; product 1 sells three times as much again, and product 2 just follows.
    rows = [(p, start + dt.timedelta(d), (2 if d >= 0 else 1) * (3 if p == 1 and d >= 0 else 1)) for p in range(1, 9) for d in range(-40, 40)]
    fact = spark.createDataFrame(rows, "product_id long, date date, units long")
    products = spark.createDataFrame([(p, "Audio " if p % 2 else "audio") for p in range(1, 10)] + [(20, None)], "product_id long, category string")
    calendar = spark.createDataFrame([(1, start), (2, start), (20, start)], "product_id long, start_date date")
    got = {r[0]: tuple(r)[2:] for r in markdown_effect(fact, products, calendar).collect()}
    assert got == {1: (168, 28, 6, 56.0, 3.0), 2: (56, 28, 6, 56.0, 1.0), 20: (0, 0, 0, None, None)}


def test_planted_shifts_are_found_within_a_month_or_two():
    months = [d.date() for d in pd.date_range("2022-01-01", periods=40, freq="MS")]

    def series(shift):
        share = [0.3 + 0.01 * (i % 2) + (shift if i >= 20 else 0) for i in range(40)]
        return pd.DataFrame({"kind": "category", "name": "x", "month": months, "share": share}).sample(frac=1, random_state=1)

    for shift, direction in ((0.1, "up"), (-0.1, "down")):
        alerts = find_shifts(series(shift))
        assert alerts.values.tolist() == [["category", "x", months[20], direction, months[20]]]
    assert find_shifts(series(0)).empty
    flat = pd.DataFrame({"kind": "category", "name": "x", "month": months, "share": 0.5})
    assert find_shifts(flat).empty


def test_shifts_of_categories_and_states(spark):
    months = [d.date() for d in pd.date_range("2024-01-01", periods=16, freq="MS")]
    rows = [(100 * i + k, m, "Audio " if k < (4 + i % 2 if i < 14 else 20) else "tv", " ny", 1) for i, m in enumerate(months) for k in range(30)]
    fact = spark.createDataFrame(rows, "order_id long, date date, category string, state string, units int")
    got = {tuple(r) for r in sales_shift_alerts(fact, "2025-04-30").collect()}
    assert got == {("category", "audio", months[14], "up", months[14]), ("category", "tv", months[14], "down", months[14])}
