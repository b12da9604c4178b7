"""Lasting shifts in the share of sales that a category or state has."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import month_start, outer_trimmed
from cartwheel.operators.cleaning import normalize_code
from cartwheel.operators.segments import as_date

BASELINE_MONTHS = 12
#: Standard deviations that a month may be off without counting, and the sum of what goes beyond that raises an alert.
SLACK, LIMIT = 1.0, 5.0
#: A baseline that varies less has no shifts to speak of.
LEAST_SPREAD = 1e-9

ALERTS = "kind string, name string, month date, direction string, since date"


def find_shifts(series: pd.DataFrame) -> pd.DataFrame:
    """The alerts of one series (kind, name, month, share), by cumulative sums in both directions.

    A year sets the mean and spread. Each later month adds to the sums what lies
    beyond the slack. After an alert, the next year is the new baseline.
    """
    series = series.sort_values("month")
    months, shares, alerts, start = list(series.month), series.share.astype(float), [], 0
    while start + BASELINE_MONTHS < len(months):
        base = shares.iloc[start : start + BASELINE_MONTHS]
        mean, spread = base.mean(), base.std()
        if spread < LEAST_SPREAD:
            break
        sums, since = {"up": 0.0, "down": 0.0}, {}
        for i in range(start + BASELINE_MONTHS, len(months)):
            off = (shares.iloc[i] - mean) / spread
            for direction, more in (("up", off), ("down", -off)):
                before, sums[direction] = sums[direction], max(0.0, sums[direction] + more - SLACK)
                if not before:
                    since[direction] = months[i]
            over = [d for d in sums if sums[d] > LIMIT]
            if over:
                alerts.append((months[i], over[0], since[over[0]]))
                break
        else:
            break
        start = i + 1
    out = pd.DataFrame(alerts, columns=["month", "direction", "since"])
    out.insert(0, "kind", series.kind.iloc[0])
    out.insert(1, "name", series["name"].iloc[0])
    return out


def monthly_shares(fact: DataFrame, as_of) -> DataFrame:
    """Each category's and state's share of a month's distinct orders, from its first month on: (kind, name, month, share)."""
    fact = fact.where(F.col("date") <= as_date(as_of))
    place = F.struct(F.lit("state").alias("kind"), normalize_code("state").alias("name"))
    group = F.struct(F.lit("category").alias("kind"), F.lower(outer_trimmed("category")).alias("name"))
    rows = fact.select(month_start("date").alias("month"), "order_id", F.explode(F.array(group, place)).alias("of"))
    orders = rows.select("of.kind", "of.name", "month", "order_id").where("name <> ''").distinct()
    counts = orders.groupBy("kind", "name", "month").agg(F.count(F.lit(1)).alias("n"))
    totals = fact.select(month_start("date").alias("month"), "order_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    months = F.sequence(F.min("month"), F.trunc(as_date(as_of), "month"), F.expr("interval 1 month"))
    every = counts.groupBy("kind", "name").agg(months.alias("months")).select("kind", "name", F.explode("months").alias("month"))
    share = F.coalesce(F.col("n") / F.col("total"), F.lit(0.0))
    return every.join(counts, ["kind", "name", "month"], "left").join(totals, "month", "left").select("kind", "name", "month", share.alias("share"))


def sales_shift_alerts(fact: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Months in which a category's or state's share of orders has lastingly risen or fallen.

    Spark counts the orders; a series then has one row for each month.
    """
    return monthly_shares(fact, as_of).groupBy("kind", "name").applyInPandas(find_shifts, ALERTS)
