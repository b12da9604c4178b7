"""Boundary and NULL rules on small rows built here (all values made up for
the tests), plus a heavily skewed customer checked against brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from cartwheel.operators import cleaning, marts, quality, segments
from cartwheel.sources.schemas import SCHEMAS

D0 = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def orders_df(spark, rows):
    """rows: (order_id, customer_id, order_date, campaign_id, first_order_date)."""
    full = [
        (o, c, None, d, camp, "US", "x", "CA", "email", None, None, fo, None, 1, 1, Decimal("10.00"), Decimal("2.00"))
        for o, c, d, camp, fo in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["shop_orders"])


def test_order_segment_boundaries(spark):
    rows = [
        (1, 7, day(0), None, None),
        (2, 7, day(0), None, None),  # same day: gap 0
        (3, 7, day(90), None, None),  # gap 90: Engage
        (4, 7, day(181), None, None),  # gap 91: Winback
        (5, 8, day(10), None, None),
        (6, 8, day(5), None, None),  # back-dated: becomes the first order
    ]
    got = {r.order_id: r.segment for r in segments.order_segments(orders_df(spark, rows)).collect()}
    assert got == {1: "Acquire", 2: "Engage", 3: "Engage", 4: "Winback", 6: "Acquire", 5: "Engage"}


def test_customer_segment_thresholds(spark):
    as_of = dt.date(2025, 9, 30)

    def back(n):
        return as_of - dt.timedelta(days=n)

    rows = [
        (1, 1, back(400), None, None), (2, 1, back(60), None, None),
        (3, 2, back(400), None, None), (4, 2, back(61), None, None),
        (5, 3, back(400), None, None), (6, 3, back(180), None, None),
        (7, 4, back(400), None, None), (8, 4, back(181), None, None),
        (9, 5, back(-5), None, None),
        (10, 6, back(500), None, None),
        (11, 99, back(3), None, None),  # customer unknown to the customer table
    ]
    customers = spark.createDataFrame(
        [(c, None, None, None, (D0 if c == 1 else None), None) for c in (1, 2, 3, 4, 5, 6, 7)],
        SCHEMAS["shop_customers"],
    )
    got = {
        r.customer_id: (r.segment, r.recency_bucket, r.days_since_last_order, r.first_order_date)
        for r in segments.customer_segments(customers, orders_df(spark, rows), as_of).collect()
    }
    assert got == {
        1: ("engage", "0-60", 60, D0),
        2: ("engage", "61-180", 61, None),
        3: ("engage", "61-180", 180, None),
        4: ("winback", "180+", 181, None),
        5: ("acquire", "0-60", -5, None),
        6: ("acquire", "180+", 500, None),
    }


def test_campaign_order_flag_is_three_valued(spark):
    rows = [
        (1, 1, day(0), None, day(0)),
        (2, 1, day(0), 5, day(0)),
        (3, 1, day(0), 5, None),
        (4, 1, day(1), 5, day(0)),
        (5, 1, day(0), 6, day(0)),
    ]
    got = {r.order_id: r.is_new_customer for r in marts.campaign_orders(orders_df(spark, rows)).collect()}
    assert got == {1: False, 2: True, 3: None, 4: False, 5: True}


def test_dedupe_sessions_matches_nulls_and_keeps_lowest_id(spark):
    rows = [
        (10, None, day(0), "email", None, "cpc", 3),
        (11, None, day(0), "email", None, "cpc", 3),
        (12, None, day(0), "Email", None, "cpc", 3),
        (10, None, day(0), "email", None, "cpc", 3),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["web_sessions"])
    assert sorted(r.session_id for r in cleaning.dedupe_sessions(df).collect()) == [10, 12]
    origins = cleaning.number_origins(df)
    numbered = cleaning.dedupe_sessions(df, origins)
    assert sorted(numbered.collect()) == sorted(cleaning.dedupe_sessions(df).collect())
    assert cleaning.number_origins(df, most=1) is None


def test_dedupe_order_lines_tie_break(spark):
    P = Decimal

    rows = [
        (1, 2, 9, 3, P("5.00"), P("0.1000"), P("4.50"), None, None),
        (1, 1, 9, 3, P("5.00"), P("0.1000"), P("4.50"), P("1.00"), None),
        (1, 3, 9, 2, P("1.00"), P("0.0000"), P("1.00"), None, None),
        (2, 1, 9, 1, P("2.00"), P("0.0000"), P("2.00"), P("1.00"), P("1.00")),
        (2, 1, 9, 1, P("2.00"), P("0.0000"), P("2.00"), None, P("1.00")),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["order_lines"])
    got = {(r.order_id, r.product_id): tuple(r) for r in cleaning.dedupe_order_lines(df).collect()}
    assert got[(1, 9)] == rows[1]
    assert got[(2, 9)] == rows[4]


def test_normalize_places_and_aliases(spark):
    df = spark.createDataFrame(
        [(1, "  new   YORK ", " ca ", " united   states "), (2, "winston-salem", "", "usa"), (3, None, "tx", "US")],
        "order_id long, city string, state string, country string",
    )
    aliases = spark.createDataFrame(
        [("country", "United States", "US"), ("country", " USA", "US")], "kind string, raw string, canonical string"
    )
    got = {r.order_id: tuple(r)[1:] for r in cleaning.normalize_places(df, aliases).collect()}
    assert got == {1: ("New York", "CA", "US"), 2: ("Winston-Salem", None, "US"), 3: (None, "TX", "US")}
    again = {r.order_id: tuple(r)[1:] for r in cleaning.normalize_places(cleaning.normalize_places(df, aliases), aliases).collect()}
    assert again == got


def test_primary_keys_count_blank_and_null(spark):
    spend = spark.createDataFrame(
        [(day(0), "", 1, None, Decimal("1.00"), None), (day(0), "", 1, None, Decimal("1.00"), None),
         (day(0), "email", 1, None, Decimal("1.00"), None), (day(0), None, 1, None, Decimal("1.00"), None)],
        SCHEMAS["campaign_spend"],
    )
    r = quality.primary_key_summary(spend, "campaign_spend", ("date", "channel", "campaign_id")).collect()[0]
    assert (r.checked, r.null_keys, r.duplicate_keys, r.excess_rows) == (4, 1, 1, 1)


def test_display_channel_fallbacks(spark):
    campaigns = spark.createDataFrame(
        [(1, "A (paid_social)", "x", D0, None), (2, "B (EMAIL)", "x", D0, None), (3, "C", "x", D0, None)],
        SCHEMAS["shop_campaigns"],
    )
    spend = spark.createDataFrame(
        [
            (day(0), "", 1, None, Decimal("1.00"), Decimal("1.00")),
            (day(1), "affiliate", 1, None, Decimal("1.00"), None),
            (day(0), "paid_search", 3, None, Decimal("1.00"), Decimal("1.00")),
        ],
        SCHEMAS["campaign_spend"],
    )
    sessions = spark.createDataFrame(
        [(1, None, day(2), None, None, None, 1), (2, None, day(2), None, None, None, 2), (3, None, day(5), None, None, None, 3)],
        SCHEMAS["web_sessions"],
    )
    empty_orders = orders_df(spark, [])
    lines = spark.createDataFrame([], SCHEMAS["order_lines"])
    perf = marts.campaign_performance_daily(
        spend, sessions, empty_orders, lines, segments.order_segments(empty_orders), campaigns
    )
    got = {(r.campaign_id, r.date): (r.channel, r.spend) for r in perf.collect()}
    assert got == {
        (1, day(0)): ("Paid Social", Decimal("1.00")),  # '' wins the minimum, then the name suffix
        (1, day(1)): ("Affiliate", Decimal("0.00")),
        (1, day(2)): ("Paid Social", Decimal("0.00")),  # campaign-wide minimum is '' too
        (2, day(2)): ("Email", Decimal("0.00")),
        (3, day(0)): ("Paid Search", Decimal("1.00")),
        (3, day(5)): ("Paid Search", Decimal("0.00")),
    }


def brute_force_segments(pdf: pd.DataFrame, engage_days: int = 90) -> dict:
    out = {}
    for _, g in pdf.sort_values(["customer_id", "order_date", "order_id"]).groupby("customer_id"):
        prev = None
        for r in g.itertuples():
            if prev is None:
                out[r.order_id] = "Acquire"
            else:
                out[r.order_id] = "Engage" if (r.order_date - prev).days <= engage_days else "Winback"
            prev = r.order_date
    return out


def test_skewed_customer_matches_brute_force(spark):
    import random

    rng = random.Random(5)
    rows = [(i, 1, day(rng.randrange(0, 900)), None, None) for i in range(1, 3001)]  # one hot buyer
    rows += [(10_000 + i, 2 + i % 50, day(rng.randrange(0, 900)), None, None) for i in range(600)]
    df = orders_df(spark, rows)
    want = brute_force_segments(pd.DataFrame(rows, columns=["order_id", "customer_id", "order_date", "c", "f"]))
    got = {r.order_id: r.segment for r in segments.order_segments(df).collect()}
    assert got == want
    shuffled = {r.order_id: r.segment for r in segments.order_segments(df.repartition(17)).collect()}
    assert shuffled == want
    gaps = segments.order_gaps(df).agg(F.sum("n")).collect()[0][0]
    assert gaps == len(rows) - 51
