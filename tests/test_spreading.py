"""Steps that hold many keys at once get more tasks as their tables grow."""

from __future__ import annotations

import datetime as dt
import re

from cartwheel.operators import journeys, quality
from cartwheel.sources.schemas import SCHEMAS


def tasks_by(df, *keys: str) -> set[int]:
    """Numbers of tasks that the plan deals rows over by these keys."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(rf"hashpartitioning\({', '.join(rf'{k}#\d+L?' for k in keys)}, (\d+)\)", plan)}


def test_parent_keys_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(quality, "PLAIN_ROWS_PER_TASK", 10)
    sessions = spark.range(300).toDF("session_id")
    found = quality.foreign_key_summary(spark.range(290, 310).toDF("session_id"), "session_id", sessions, "rule")
    assert 30 in tasks_by(found, "session_id")
    assert tuple(found.first()) == ("rule", 20, 10)


def test_primary_keys_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(quality, "PLAIN_ROWS_PER_TASK", 10)
    found = quality.primary_key_summary(spark.range(300).selectExpr("id % 299 AS session_id"), "web_sessions", ("session_id",))
    assert tasks_by(found, "session_id") == {30}
    assert tuple(found.first()) == ("web_sessions", 300, 0, 1, 1)


def test_sessions_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(journeys, "PLAIN_ROWS_PER_TASK", 10)
    day = dt.date(2025, 1, 1)
    sessions = spark.createDataFrame([(i, i % 50, day, "email", None, None, None) for i in range(300)], SCHEMAS["web_sessions"])
    orders = spark.createDataFrame([(1, 7, day)], "order_id long, customer_id long, order_date date")
    days = journeys.journey_days(orders, sessions)
    assert tasks_by(days, "customer_id", "session_date") == tasks_by(days, "customer_id") - {8} == {30}
    assert days.where("won").count() == 1 and days.count() == 50
