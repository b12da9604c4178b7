"""Random small order sets (made up here) against brute-force answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.operators.cleaning import clean_orders
from cartwheel.operators.reports import repeat_purchase_timing
from cartwheel.operators.segments import order_segments
from cartwheel.sources.schemas import SCHEMAS

D0 = dt.date(2024, 1, 1)

order_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 400), st.booleans()),  # customer, day, sent twice
    min_size=1,
    max_size=40,
)


def frame(spark, rows):
    full = []
    for i, (c, d, twice) in enumerate(rows, start=1):
        row = (i, c, None, D0 + dt.timedelta(days=d), None, None, None, None, None, None, None, None, None, 1, 1,
               Decimal("1.00"), None)
        full += [row, row] if twice else [row]
    return spark.createDataFrame(full, SCHEMAS["shop_orders"])


def brute(rows, engage_days):
    seg, gaps = {}, []
    by_customer = {}
    for i, (c, d, _) in enumerate(rows, start=1):
        by_customer.setdefault(c, []).append((d, i))
    for orders in by_customer.values():
        orders.sort()
        prev = None
        for d, i in orders:
            if prev is None:
                seg[i] = "Acquire"
            else:
                gaps.append(d - prev)
                seg[i] = "Engage" if d - prev <= engage_days else "Winback"
            prev = d
    return seg, gaps


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=order_rows, engage_days=st.sampled_from([0, 30, 90]))
def test_segments_and_gaps_match_brute_force(spark, rows, engage_days):
    orders = clean_orders(frame(spark, rows))
    want_seg, want_gaps = brute(rows, engage_days)
    got = {r.order_id: r.segment for r in order_segments(orders, engage_days).collect()}
    assert got == want_seg
    t = repeat_purchase_timing(orders).collect()[0]
    assert t.gaps == len(want_gaps)
    if want_gaps:
        assert np.isclose(t.median_days, np.percentile(want_gaps, 50))
        assert np.isclose(t.p75_days, np.percentile(want_gaps, 75))
        assert np.isclose(t.mean_days, np.mean(want_gaps))
    else:
        assert t.median_days is None and t.mean_days is None


def month_ends(first: dt.date, last: dt.date):
    y, m = first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return
        yield end
        y, m = nxt.year, nxt.month


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 5), st.integers(0, 420), st.booleans()), min_size=1, max_size=30))
def test_segment_snapshots_match_brute_force(spark, rows):
    from cartwheel.operators.reports import customer_segment_snapshots

    start = dt.date(2024, 8, 1)
    full = [
        (i, c, None, start + dt.timedelta(days=d), None, None, None, None, None, None, None, None, None, 1, 1,
         Decimal("1.00"), None)
        for i, (c, d, _) in enumerate(rows, start=1)
    ]
    orders = spark.createDataFrame(full, SCHEMAS["shop_orders"])
    customers = spark.createDataFrame([(c, None, None, None, None, None) for c in (1, 2, 3, 4)], SCHEMAS["shop_customers"])
    until = dt.date(2025, 9, 30)
    got = {
        (r.snapshot_date, r.segment, r.recency_bucket): r.customers
        for r in customer_segment_snapshots(customers, orders, until).collect()
    }
    want: dict = {}
    first = min(r[3] for r in full)
    for e in month_ends(first, dt.date(2025, 9, 30)):
        for c in (1, 2, 3, 4):
            mine = [r[3] for r in full if r[1] == c and r[3] <= e]
            if not mine:
                continue
            days = (e - max(mine)).days
            seg = "acquire" if len(mine) == 1 else ("engage" if days <= 180 else "winback")
            bucket = "0-60" if days <= 60 else ("61-180" if days <= 180 else "180+")
            want[(e, seg, bucket)] = want.get((e, seg, bucket), 0) + 1
    assert got == want
