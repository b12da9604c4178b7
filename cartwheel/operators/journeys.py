"""Which channels lead to orders: conversion paths, and what would be lost without a channel.

A session belongs to its customer's next order. That order is looked up for
customer days, not for sessions, so windows run over sets that the calendar
bounds. Channels are first put in order within a day, then day after day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import outer_trimmed
from cartwheel.operators.cleaning import dedupe_sessions
from cartwheel.operators.reports import zero_money
from cartwheel.operators.segments import order_days
from cartwheel.operators.spreading import PLAIN_ROWS_PER_TASK, spread_by
from cartwheel.sources.sinks import checkpoint_root

START, ORDER, NOTHING = "start", "order", "nothing"
#: Stands before a channel's name among the steps, to tell it from these three.
CHANNEL = ":"


def merged(channels: Column) -> Column:
    """A list of channels with equal neighbours merged into one."""
    return F.filter(channels, lambda c, i: (i == 0) | (c != F.get(channels, i - 1)))


def journey_days(orders: DataFrame, sessions: DataFrame, window_days: int = 30) -> DataFrame:
    """The channels of each day of a journey, in order.

    A journey is a customer's sessions before one order: (customer_id, order_id,
    won). ``won`` tells those that the order follows within ``window_days`` days; a
    journey to a later order, or to none, didn't lead to it. Sessions recorded
    twice count once; those without a customer or channel are left out.
    """
    if not 7 <= window_days <= 30:
        raise ValueError("window_days must be between 7 and 30")
    channel = F.lower(outer_trimmed("channel"))
    n_sessions = sessions.count()
    known = spread_by(sessions.where(F.col("customer_id").isNotNull()), ["customer_id", "session_date"], n_sessions, PLAIN_ROWS_PER_TASK)
    visits = dedupe_sessions(known).select(
        "customer_id", F.col("session_date").alias("day"), "session_id", channel.alias("channel")
    )
    visits = visits.where(F.col("channel") != "").groupBy("customer_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("session_id", "channel"))).alias("visits")
    )
    next_order = F.struct(F.col("order_date"), F.col("first_order_id").alias("order_id"))
    ordered = order_days(orders).select("customer_id", F.col("order_date").alias("day"), next_order.alias("next"))
    days = spread_by(visits.unionByName(ordered, allowMissingColumns=True), "customer_id", n_sessions, PLAIN_ROWS_PER_TASK)
    backwards = (
        Window.partitionBy("customer_id")
        .orderBy(F.desc("day"), F.col("next").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = days.withColumn("next", F.last("next", ignorenulls=True).over(backwards)).where(F.col("visits").isNotNull())
    won = F.coalesce(F.datediff("next.order_date", "day") <= window_days, F.lit(False))
    return found.select("customer_id", "next.order_id", won.alias("won"), "day", merged(F.col("visits.channel")).alias("channels"))


def conversion_paths(orders: DataFrame, sessions: DataFrame, window_days: int = 30) -> DataFrame:
    """Orders and header revenue of each sequence of channels that led to them.

    Orders without a session have a NULL path. A path gathers at most one list for
    each day of the window.
    """
    paths = (
        journey_days(orders, sessions, window_days)
        .where("won")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(F.struct("day", "channels"))).alias("days"))
        .select("order_id", F.array_join(merged(F.flatten("days.channels")), " > ").alias("path"))
    )
    return orders.select("order_id", "revenue").join(paths, "order_id", "left").groupBy("path").agg(
        F.count(F.lit(1)).alias("orders"), zero_money(F.sum("revenue")).alias("revenue")
    )


def journey_steps(days: DataFrame) -> DataFrame:
    """How often each step (origin, target) is taken, from start over channels to order or nothing."""
    journey = ["customer_id", "order_id", "won"]
    along = Window.partitionBy(*journey).orderBy("day")
    named = days.withColumn("channels", F.transform("channels", lambda c: F.concat(F.lit(CHANNEL), c)))
    before = F.coalesce(F.lag(F.element_at("channels", -1)).over(along), F.lit(START))
    stop = F.when(F.lead("day").over(along).isNull(), F.when(F.col("won"), ORDER).otherwise(NOTHING))
    path = F.array_compact(F.concat(F.array(before), "channels", F.array(stop)))
    steps = F.transform(F.slice("path", 2, F.size("path")), lambda x, i: F.struct(F.get("path", i).alias("origin"), x.alias("target")))
    taken = named.select(path.alias("path")).select(F.explode(steps).alias("step")).select("step.*").where("origin <> target")
    return taken.groupBy("origin", "target").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Solves the Markov chain of the steps with all channels, and without each one."""
    names = sorted({x for x in (*steps.origin, *steps.target) if x.startswith(CHANNEL)})
    place = {x: i for i, x in enumerate([*names, START])}
    n = len(place)
    moves, wins, total = np.zeros((n, n)), np.zeros(n), steps.groupby("origin").n.sum()
    for origin, target, count in zip(steps.origin, steps.target, steps.n):
        if target == ORDER:
            wins[place[origin]] = count / total[origin]
        elif target != NOTHING:
            moves[place[origin], place[target]] = count / total[origin]
    chance = np.linalg.solve(np.eye(n) - moves, wins)[-1]
    effects = []
    for i in range(len(names)):
        without = moves.copy()
        without[:, i] = 0
        effects.append(1 - np.linalg.solve(np.eye(n) - without, wins)[-1] / chance if chance else None)
    return pd.DataFrame({"channel": [x.removeprefix(CHANNEL) for x in names], "removal_effect": pd.array(effects, "Float64")})


def channel_removal_effects(orders: DataFrame, sessions: DataFrame, window_days: int = 30) -> DataFrame:
    """Orders credited to each channel, by how many would be lost without it.

    Journeys with and without an order give the chances of stepping from one channel
    to the next. A channel's removal effect is the share of orders lost when every
    step into it leads nowhere. Spark counts the steps; the chain that is solved at
    the end has one row for each pair of channels.
    """
    # The steps and the number of orders both read the journeys, and must see the same ones.
    checkpoint_root(orders.sparkSession)
    days = journey_days(orders, sessions, window_days).checkpoint()
    steps = journey_steps(days)
    effects = steps.groupBy().applyInPandas(removal_effects, "channel string, removal_effect double")
    won = days.where("won").select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    share = F.col("removal_effect") / F.sum("removal_effect").over(Window.partitionBy())
    return effects.select("channel", "removal_effect", (share * won).alias("credited_orders"))
