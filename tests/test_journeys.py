"""Conversion paths, channel credits, refunds and the reorder curve, on cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cartwheel.operators.cleaning import clean_orders
from cartwheel.operators.journeys import channel_removal_effects, conversion_paths
from cartwheel.operators.refunds import unmatched_refunds
from cartwheel.operators.reports import reorder_curve, repeat_purchase_timing
from cartwheel.plans import reports as pr
from cartwheel.sources.published import read_stored
from cartwheel.sources.schemas import SCHEMAS
from cartwheel.sources.sinks import output_path
from cartwheel.sources.tables import ShopTables

DAY = dt.date(2025, 1, 1)


def orders_of(spark, rows):
    """Orders from (order_id, customer_id, day, revenue)."""
    return spark.createDataFrame([(i, c, DAY + dt.timedelta(d), r) for i, c, d, r in rows], "order_id long, customer_id long, order_date date, revenue int")


def sessions_of(spark, rows):
    """Sessions from (customer_id, day, channel), numbered in order."""
    return spark.createDataFrame([(i, c, DAY + dt.timedelta(d), ch, None, None, i) for i, (c, d, ch) in enumerate(rows)], SCHEMAS["web_sessions"])


def test_paths_merge_equal_neighbours_and_go_to_the_next_order(spark):
    orders = orders_of(spark, [(1, 1, 10, 5), (2, 1, 10, 7), (3, 1, 60, 11), (4, 2, 5, 13)])
    visits = [(1, 0, "Email "), (1, 3, "email"), (1, 3, "direct"), (1, 10, "direct"), (1, 12, "affiliate"), (1, 40, "email"), (None, 4, "email"), (2, 4, " ")]
    got = {tuple(r) for r in conversion_paths(orders, sessions_of(spark, visits)).collect()}
    assert got == {("email > direct", 1, 5), ("email", 1, 11), (None, 2, 20)}


def test_removal_effects_equal_a_direct_solution(spark):
    # Two customers buy, over a > b and over b; one leaves after a > c, one after c.
    orders = orders_of(spark, [(1, 1, 10, 1), (2, 2, 10, 1), (3, 4, 60, 1)])
    visits = [(1, 1, "a"), (1, 2, "b"), (2, 3, "b"), (3, 1, "a"), (3, 1, "c"), (4, 0, "c")]
    got = {r.channel: r for r in channel_removal_effects(orders, sessions_of(spark, visits)).collect()}
    # From start: a 1/2, b 1/4, c 1/4. From a: b 1/2, c 1/2. Only b leads to orders: 1/4 + 1/2 * 1/2.
    assert [got[c].removal_effect for c in "abc"] == pytest.approx([0.5, 1.0, 0.0])
    assert [got[c].credited_orders for c in "abc"] == pytest.approx([2 / 3, 4 / 3, 0.0])


def test_credits_add_up_to_the_orders_with_sessions(spark, sf0001):
    paths = pr.run_conversion_paths(spark, sf0001).collect()
    credits = pr.run_channel_removal_effects(spark, sf0001).collect()
    assert sum(r.credited_orders for r in credits) == pytest.approx(sum(r.orders for r in paths if r.path))
    none = channel_removal_effects(orders_of(spark, [(1, 1, 50, 1)]), sessions_of(spark, [(1, 0, "a")])).collect()
    assert [tuple(r) for r in none] == [("a", None, None)]


def test_refunds_add_up_and_leave_repeat_timing(spark, sf001):
    t = ShopTables(spark, sf001)
    orders = clean_orders(t.shop_orders)
    refunded = pr.run_refunded_orders(spark, sf001)
    apart = read_stored(spark, output_path(spark, "unmatched_refunds"))
    everything = t.order_refunds.distinct()
    total = lambda df, c: df.selectExpr(f"coalesce(sum({c}), 0)").first()[0]
    assert total(refunded, "refunded") + total(apart, "amount") == total(everything, "amount")
    assert apart.count() == unmatched_refunds(t.order_refunds, orders).count() > 0
    timing = repeat_purchase_timing(orders, refunded).first()
    left = orders.join(refunded, "order_id", "left_anti")
    assert timing == repeat_purchase_timing(left).first() and timing.gaps < repeat_purchase_timing(orders).first().gaps


def test_reorder_curve_counts_open_waits(spark):
    orders = orders_of(spark, [(1, 1, 0, 1), (2, 1, 10, 1), (3, 2, 5, 1), (4, 3, 10, 1), (5, 3, 10, 1), (6, 3, 99, 1)])
    got = [tuple(r) for r in reorder_curve(orders, "2025-01-21").orderBy("day").collect()]
    # Waits: 10 and 0 days end in a return; 10, 15 and 10 days are still open.
    assert [r[:4] for r in got] == [(0, 5, 1, 0), (10, 4, 1, 2), (15, 1, 0, 1)]
    assert np.allclose([r[4] for r in got], [0.2, 1 - 0.8 * 0.75, 1 - 0.8 * 0.75])
