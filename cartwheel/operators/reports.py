"""Sales, product, geography, segment and traffic reports.

Most reports read the order-line fact (:func:`marts.order_line_fact`).
Distinct counts are taken after reducing rows to the counted grain (for
example month, customer, order), so Spark never multiplies rows to compute
several distinct counts at once, and windows only ever run over already
aggregated rows (states, categories, products, months), never over a fact.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import days_between, growth, line_revenue, money, month_start, outer_trimmed, ratio
from cartwheel.operators.cleaning import distinct_sessions, session_bucket
from cartwheel.operators.segments import (
    ORDER_SEGMENTS,
    as_date,
    order_days,
    order_gaps,
    recency_labels,
)
from cartwheel.sources.schemas import TOTAL

CURRENT, PRIOR = "current", "prior"


def period_of(date_col: str | Column, start: Column, end: Column) -> Column:
    """'current' for [start, end], 'prior' for the same span a year earlier
    (29 February maps to 28 February), else NULL."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(d.between(start, end), CURRENT).when(
        d.between(F.add_months(start, -12), F.add_months(end, -12)), PRIOR
    )


def ytd_period(date_col: str | Column, as_of) -> Column:
    a = as_date(as_of)
    return period_of(date_col, F.trunc(a, "year"), a)


def mtd_period(date_col: str | Column, as_of) -> Column:
    a = as_date(as_of)
    return period_of(date_col, F.trunc(a, "month"), a)


def zero_money(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0)).cast(TOTAL)


def period_sums(fact: DataFrame, as_of, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: revenue, profit and orders for the current and prior
    year-to-date periods. Rows are reduced to (keys, period, order) first."""
    tagged = fact.withColumn("_period", ytd_period("date", as_of)).where(F.col("_period").isNotNull())
    per_order = tagged.groupBy(*keys, "_period", "order_id").agg(
        F.sum("line_revenue").alias("r"), F.sum("line_gross_profit").alias("g")
    )
    cur, pri = F.col("_period") == CURRENT, F.col("_period") == PRIOR
    return per_order.groupBy(*keys).agg(
        zero_money(F.sum(F.when(cur, F.col("r")))).alias("revenue"),
        zero_money(F.sum(F.when(pri, F.col("r")))).alias("prior_revenue"),
        zero_money(F.sum(F.when(cur, F.col("g")))).alias("gross_profit"),
        zero_money(F.sum(F.when(pri, F.col("g")))).alias("prior_gross_profit"),
        F.count_if(cur).alias("orders"),
        F.count_if(pri).alias("prior_orders"),
    )


def sales_ytd(fact: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Year-to-date revenue, profit, orders and AOV against a year earlier."""
    s = period_sums(fact, as_of, [])
    totals = s
    aov, prior_aov = ratio("revenue", "orders"), ratio("prior_revenue", "prior_orders")
    return totals.select(
        "revenue",
        "prior_revenue",
        growth("revenue", "prior_revenue").alias("revenue_growth"),
        "gross_profit",
        "prior_gross_profit",
        growth("gross_profit", "prior_gross_profit").alias("gross_profit_growth"),
        "orders",
        "prior_orders",
        growth("orders", "prior_orders").alias("orders_growth"),
        aov.alias("aov"),
        prior_aov.alias("prior_aov"),
        growth(aov, prior_aov).alias("aov_growth"),
    )


def category_ytd(fact: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Year-to-date revenue and profit per category, with growth."""
    s = period_sums(fact, as_of, ["category"])
    return s.select(
        "category",
        "revenue",
        "prior_revenue",
        growth("revenue", "prior_revenue").alias("revenue_growth"),
        "gross_profit",
        "prior_gross_profit",
        growth("gross_profit", "prior_gross_profit").alias("gross_profit_growth"),
    )


def _ranked_by(metric: str, tie: str) -> list[Column]:
    if metric not in ("revenue", "gross_profit"):
        raise ValueError("metric must be 'revenue' or 'gross_profit'")
    return [F.col(f"_{metric}").desc_nulls_last(), F.col(tie).asc()]


def period_line_sums(fact: DataFrame, as_of, keys: Sequence[str]) -> DataFrame:
    """Per keys: current revenue and profit (NULL when all values are NULL),
    prior revenue, and whether a current-period row exists."""
    p = ytd_period("date", as_of)
    cur, pri = p == CURRENT, p == PRIOR
    return (
        fact.withColumn("_p", p)
        .where(F.col("_p").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(F.when(cur, F.col("line_revenue"))).alias("_revenue"),
            F.sum(F.when(cur, F.col("line_gross_profit"))).alias("_gross_profit"),
            F.sum(F.when(pri, F.col("line_revenue"))).alias("_prior_revenue"),
            F.max(cur).alias("_in_current"),
        )
        .where(F.col("_in_current"))
    )


def top_products_by_category(
    fact: DataFrame, products: DataFrame, as_of="2025-09-30", metric: str = "revenue", k: int = 5
) -> DataFrame:
    """The k leading products of each category by current-period metric.

    Ties go to the lower product_id; a NULL sum ranks last. The window runs
    over per-product aggregates, partitioned by category.
    """
    s = period_line_sums(fact, as_of, ["category", "product_id"])
    names = products.select("product_id", "product_name")
    w = Window.partitionBy("category").orderBy(*_ranked_by(metric, "product_id"))
    top = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(names, "product_id", "left").select(
        "category",
        F.col("rank").cast("int"),
        "product_id",
        "product_name",
        money("_revenue").alias("revenue"),
        money("_gross_profit").alias("gross_profit"),
        zero_money("_prior_revenue").alias("prior_revenue"),
        growth("_revenue", "_prior_revenue").alias("revenue_growth"),
    )


def top_states(fact: DataFrame, as_of="2025-09-30", metric: str = "revenue", k: int = 7) -> DataFrame:
    """The k leading ship-to states (as stored) by current-period metric."""
    s = period_line_sums(fact.where(F.col("state").isNotNull()), as_of, ["state"])
    top = s.orderBy(*_ranked_by(metric, "state")).limit(k)
    w = Window.orderBy(*_ranked_by(metric, "state"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "state",
        money("_revenue").alias("revenue"),
        money("_gross_profit").alias("gross_profit"),
        zero_money("_prior_revenue").alias("prior_revenue"),
        growth("_revenue", "_prior_revenue").alias("revenue_growth"),
    )


def state_category_profit_mix(fact: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Current-period profit per (state, category) and its share of the state."""
    cur = fact.where(ytd_period("date", as_of) == CURRENT)
    s = cur.groupBy("state", "category").agg(zero_money(F.sum("line_gross_profit")).alias("gross_profit"))
    state_total = F.sum("gross_profit").over(Window.partitionBy("state"))
    return s.select(
        "state", "category", "gross_profit", F.when(state_total != 0, ratio("gross_profit", state_total)).alias("profit_share")
    )


def regional_index(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue share over customer share per customer (region, state).

    Revenue is first summed per customer, then attached to the customer's
    home place; the shares divide by grand totals taken over the few
    (region, state) rows.
    """
    places = customers.select("customer_id", "region", "state")
    revenue = fact.groupBy("customer_id").agg(F.sum("line_revenue").alias("r"))
    per_customer = places.join(revenue, "customer_id", "left")
    s = per_customer.groupBy("region", "state").agg(
        F.count(F.lit(1)).alias("customers"), zero_money(F.sum("r")).alias("revenue")
    )
    everyone = Window.partitionBy()
    customer_share = ratio("customers", F.sum("customers").over(everyone))
    revenue_share = ratio("revenue", F.sum("revenue").over(everyone))
    return s.select(
        "region",
        "state",
        "customers",
        "revenue",
        customer_share.alias("customer_share"),
        revenue_share.alias("revenue_share"),
        F.try_divide(revenue_share, customer_share).alias("revenue_index"),
    )


def rows_per_label(df: DataFrame, label: str, rows: Iterable[tuple[str, dict[str, Column]]]) -> DataFrame:
    """Turn one wide row into one row per label (an unpivot of fixed labels)."""
    rows = list(rows)
    fields = list(rows[0][1])
    structs = [F.struct(F.lit(l).alias(label), *[c.alias(f) for f, c in cols.items()]) for l, cols in rows]
    return df.select(F.inline(F.array(*structs))).select(label, *fields)


def segment_ytd(fact: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Year-to-date revenue per order segment (always three rows)."""
    p = ytd_period("date", as_of)
    aggs = []
    for s in ORDER_SEGMENTS:
        is_s = F.col("segment") == s
        aggs += [
            F.sum(F.when(is_s & (p == CURRENT), F.col("line_revenue"))).alias(f"{s}_c"),
            F.sum(F.when(is_s & (p == PRIOR), F.col("line_revenue"))).alias(f"{s}_p"),
        ]
    wide = fact.agg(*aggs)
    out = rows_per_label(
        wide,
        "segment",
        [(s, {"revenue": zero_money(f"{s}_c"), "prior_revenue": zero_money(f"{s}_p")}) for s in ORDER_SEGMENTS],
    )
    return out.withColumn("revenue_growth", growth("revenue", "prior_revenue"))


def segment_month_yoy(segments: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Month-to-date orders per segment against the same days a year earlier."""
    p = mtd_period("date", as_of)
    aggs = []
    for s in ORDER_SEGMENTS:
        is_s = F.col("segment") == s
        aggs += [F.count_if(is_s & (p == CURRENT)).alias(f"{s}_c"), F.count_if(is_s & (p == PRIOR)).alias(f"{s}_p")]
    wide = segments.agg(*aggs)
    out = rows_per_label(
        wide, "segment", [(s, {"orders": F.col(f"{s}_c"), "prior_orders": F.col(f"{s}_p")}) for s in ORDER_SEGMENTS]
    )
    return out.withColumn("orders_growth", growth("orders", "prior_orders"))


def repeat_purchase_timing(orders: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """Count, exact median, 75th percentile and mean of consecutive order gaps.

    ``exclude`` holds order_ids to leave out first (for example refunds).
    Gaps come weighted by multiplicity from :func:`order_gaps`, so the exact
    percentiles run over one row per distinct gap length.
    """
    if exclude is not None:
        orders = orders.join(exclude.select("order_id"), "order_id", "left_anti")
    g = order_gaps(orders)
    return g.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("gaps"),
        F.percentile("gap", 0.5, F.col("n")).cast("double").alias("median_days"),
        F.percentile("gap", 0.75, F.col("n")).cast("double").alias("p75_days"),
        F.try_divide(F.sum(F.col("gap") * F.col("n")).cast("double"), F.sum("n").cast("double")).alias("mean_days"),
    )


def reorder_curve(orders: DataFrame, as_of="2025-09-30", exclude: DataFrame | None = None) -> DataFrame:
    """Share of customers who have ordered again by each day after an order.

    A product-limit estimate: every order starts a wait, which ends with the
    customer's next order or is still open at ``as_of``. Open waits count among
    those at risk for as long as they last, so customers who haven't returned yet
    don't distort the curve, as they do the plain median of gaps. ``exclude`` works
    as in :func:`repeat_purchase_timing`. The curve has one row for each length
    that a wait has, so its windows run over a few thousand rows at most.
    """
    orders = orders.where(F.col("order_date") <= as_date(as_of))
    if exclude is not None:
        orders = orders.join(exclude.select("order_id"), "order_id", "left_anti")
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("last"))
    waits = stack_by_key(
        [
            order_gaps(orders).select(F.col("gap").alias("day"), F.col("n").alias("returns")),
            last.groupBy(days_between(as_date(as_of), "last").alias("day")).agg(F.count(F.lit(1)).alias("still_open")),
        ],
        ["day"],
        {"returns": "long", "still_open": "long"},
    )
    so_far = Window.partitionBy().orderBy("day")
    later = so_far.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = waits.withColumn("at_risk", F.sum(F.col("returns") + F.col("still_open")).over(later))
    stay = F.product(1 - F.col("returns") / F.col("at_risk")).over(so_far)
    return curve.select("day", "at_risk", "returns", "still_open", (1 - stay).alias("returned_share"))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue, profit, orders, buyers and AOV over all history."""
    per_order = fact.groupBy(month_start("date").alias("month"), "customer_id", "order_id").agg(
        F.sum("line_revenue").alias("r"), F.sum("line_gross_profit").alias("g")
    )
    per_customer = per_order.groupBy("month", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("r").alias("r"), F.sum("g").alias("g")
    )
    m = per_customer.groupBy("month").agg(
        zero_money(F.sum("r")).alias("revenue"),
        zero_money(F.sum("g")).alias("gross_profit"),
        F.sum("n").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
    )
    return m.withColumn("aov", ratio("revenue", "orders"))


def stack_by_key(parts: list[DataFrame], keys: list[str], measures: dict[str, object]) -> DataFrame:
    """Union parts on ``keys``, padding missing measures with typed zeros, then
    sum each measure per key (a full outer alignment in one shuffle)."""
    padded = []
    for p in parts:
        fill = {m: F.lit(0).cast(t) for m, t in measures.items() if m not in p.columns}
        padded.append(p.withColumns(fill).select(*keys, *measures))
    u = padded[0]
    for p in padded[1:]:
        u = u.unionByName(p)
    return u.groupBy(*keys).agg(*[F.sum(m).cast(t).alias(m) for m, t in measures.items()])


def daily_kpis(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily sessions, orders, buyers, header revenue and conversion."""
    s = distinct_sessions(sessions).groupBy(F.col("session_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    per_customer = orders.groupBy(F.col("order_date").alias("date"), "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    o = per_customer.groupBy("date").agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    d = stack_by_key([s, o], ["date"], {"sessions": "long", "orders": "long", "customers": "long", "revenue": TOTAL})
    return d.withColumn("revenue", zero_money("revenue")).withColumn("conversion", ratio("orders", "sessions"))


def months_between_starts(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering again N months later."""
    active = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    activity = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_between_starts(F.col("month"), F.col("cohort_month")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = F.max(F.add_months("cohort_month", F.col("month_offset"))).over(Window.partitionBy())
    horizon = activity.select("cohort_month", last_month.alias("last_month")).groupBy("cohort_month").agg(
        F.max("last_month").alias("last_month")
    )
    grid = sizes.join(horizon, "cohort_month").select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), months_between_starts(F.col("last_month"), F.col("cohort_month")))).alias(
            "month_offset"
        ),
    )
    return (
        grid.join(activity, ["cohort_month", "month_offset"], "left")
        .select(
            "cohort_month",
            F.col("month_offset").cast("int"),
            "cohort_size",
            F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        )
        .withColumn("retention", ratio("active_customers", "cohort_size"))
    )


def customer_value_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lifetime orders, header and line revenue, profit and timing per buyer."""
    totals = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("line_revenue"))
    c = (
        orders.select("order_id", "customer_id", "order_date", "revenue", "gross_profit")
        .join(totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            zero_money(F.sum("revenue")).alias("header_revenue"),
            zero_money(F.sum("line_revenue")).alias("line_revenue"),
            zero_money(F.sum("gross_profit")).alias("gross_profit"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return c.withColumns(
        {
            "avg_order_value": ratio("header_revenue", "orders"),
            "avg_gap_days": F.when(
                F.col("orders") > 1, ratio(F.datediff("last_order_date", "first_order_date"), F.col("orders") - 1)
            ),
        }
    )


def product_performance(fact: DataFrame) -> DataFrame:
    """Units, orders, revenue, profit and margin per product."""
    p = fact.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("category").alias("category"),
        F.sum("units").cast("long").alias("units"),
        F.countDistinct("order_id").alias("orders"),
        zero_money(F.sum("line_revenue")).alias("revenue"),
        zero_money(F.sum("line_gross_profit")).alias("gross_profit"),
    )
    return p.withColumn("margin", ratio("gross_profit", "revenue"))


def segment_mix_monthly(segments: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly orders, buyers and header revenue per order segment."""
    j = segments.select("order_id", "segment").join(
        orders.select("order_id", "customer_id", "order_date", "revenue"), "order_id"
    )
    per_customer = j.groupBy(month_start("order_date").alias("month"), "segment", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r")
    )
    m = per_customer.groupBy("month", "segment").agg(
        F.sum("n").cast("long").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        zero_money(F.sum("r")).alias("revenue"),
    )
    return m.withColumn("order_share", ratio("orders", F.sum("orders").over(Window.partitionBy("month"))))


def month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def month_end_of_index(i: Column) -> Column:
    return F.last_day(F.make_date((i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)))


def customer_segment_snapshots(
    customers: DataFrame,
    orders: DataFrame,
    until="2025-09-30",
    hot_days: int = 60,
    engage_days: int = 180,
) -> DataFrame:
    """Lifecycle segment counts as of every month end, from orders known then.

    For each month end E from the earliest order's month to ``until``'s
    month, customers are segmented with the rules of
    :func:`segments.customer_segments` (as_of = E, orders dated on or
    before E). Rather than repeating every customer for every month, each
    customer's history is cut into spans between order days; within a span
    the segment and bucket change only when the days since the last order
    cross a threshold, so a span gives at most three runs of month ends.
    Each run adds +1 at its first month end and -1 after its last, and a
    running sum over months turns these changes into counts.
    """
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    days = order_days(known.select("order_id", "customer_id", "order_date"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    spans = days.select(
        "customer_id",
        F.col("order_date").alias("last_date"),
        F.sum("orders_that_day").over(w).alias("order_count"),
        F.lead("order_date").over(w).alias("next_date"),
    )
    last_idx = month_index(F.last_day(as_date(until)))
    hot, mid, cold = recency_labels(hot_days, engage_days)
    single = F.col("order_count") == 1
    runs = [
        (0, hot_days, hot, F.when(single, "acquire").otherwise("engage")),
        (hot_days + 1, engage_days, mid, F.when(single, "acquire").otherwise("engage")),
        (engage_days + 1, None, cold, F.when(single, "acquire").otherwise("winback")),
    ]
    pieces = []
    for lo_days, hi_days, bucket, segment in runs:
        lo = F.date_add("last_date", lo_days)
        hi = F.date_sub("next_date", 1)
        if hi_days is not None:
            # least() skips NULL, so an open span (no next order) ends at the cap
            hi = F.least(hi, F.date_add("last_date", hi_days))
        first_i = month_index(F.last_day(lo))
        last_i = F.when(F.last_day(hi) == hi, month_index(hi)).otherwise(month_index(hi) - 1)
        last_i = F.least(F.coalesce(last_i, last_idx), last_idx)
        pieces.append(
            F.struct(segment.alias("segment"), F.lit(bucket).alias("recency_bucket"), first_i.alias("i0"), last_i.alias("i1"))
        )
    # one pass over the spans: each span gives its three runs, each run a +1
    # at its first month end and a -1 after its last
    runs_df = spans.select(F.explode(F.array(*pieces)).alias("r")).select("r.*").where(F.col("i0") <= F.col("i1"))
    ends = F.array(
        F.struct(F.col("i0").alias("i"), F.lit(1).alias("d")),
        F.struct((F.col("i1") + 1).alias("i"), F.lit(-1).alias("d")),
    )
    deltas = runs_df.select("segment", "recency_bucket", F.explode(ends).alias("e")).select(
        "segment", "recency_bucket", "e.i", "e.d"
    )
    changes = deltas.groupBy("segment", "recency_bucket", "i").agg(F.sum("d").alias("d"))
    grid = changes.groupBy("segment", "recency_bucket").agg(F.min("i").alias("i0")).select(
        "segment", "recency_bucket", F.explode(F.sequence("i0", last_idx)).alias("i")
    )
    cw = Window.partitionBy("segment", "recency_bucket").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    counts = grid.join(changes, ["segment", "recency_bucket", "i"], "left").withColumn(
        "customers", F.sum(F.coalesce("d", F.lit(0))).over(cw)
    )
    return counts.where(F.col("customers") > 0).select(
        month_end_of_index(F.col("i")).alias("snapshot_date"),
        "segment",
        "recency_bucket",
        F.col("customers").cast("long"),
    )


def discount_depth_by_category(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """List-price revenue, net revenue and discount per month and category."""
    j = (
        lines.join(orders.select("order_id", "order_date"), "order_id")
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    m = j.groupBy(month_start("order_date").alias("month"), "category").agg(
        money(F.sum(F.col("qty") * F.col("list_price"))).alias("list_revenue"),
        money(F.sum(F.col("qty") * F.col("net_price"))).alias("net_revenue"),
    )
    return m.withColumn("discount", money(F.col("list_revenue") - F.col("net_revenue"))).withColumn(
        "discount_share", ratio("discount", "list_revenue")
    )


def traffic_bucket() -> Column:
    return F.when(F.col("campaign_id").isNotNull(), "Campaign").otherwise(session_bucket())


def traffic_by_channel_bucket(sessions: DataFrame) -> DataFrame:
    """Daily sessions and known visitors per bucket: Campaign, Organic, Direct."""
    s = distinct_sessions(sessions).select(F.col("session_date").alias("date"), traffic_bucket().alias("bucket"), "customer_id")
    per_customer = s.groupBy("date", "bucket", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    b = per_customer.groupBy("date", "bucket").agg(
        F.sum("n").cast("long").alias("sessions"), F.count("customer_id").alias("customers")
    )
    return b.withColumn("share", ratio("sessions", F.sum("sessions").over(Window.partitionBy("date"))))


def channel_conversion_funnel(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sessions, converting sessions and orders per session channel."""
    per_session = orders.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    s = distinct_sessions(sessions).select("session_id", month_start("session_date").alias("month"), "channel")
    m = s.join(per_session, "session_id", "left").groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("n_orders").alias("converting_sessions"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("long").alias("orders"),
    )
    return m.withColumn("conversion", ratio("converting_sessions", "sessions"))



WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _activity_by(sessions: DataFrame, orders: DataFrame, key_name: str, key_of) -> DataFrame:
    """Sessions and clean orders counted per calendar key, with conversion."""
    s = distinct_sessions(sessions).groupBy(key_of(F.col("session_date")).alias(key_name)).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    o = orders.groupBy(key_of(F.col("order_date")).alias(key_name)).agg(F.count(F.lit(1)).alias("orders"))
    return stack_by_key([s, o], [key_name], {"sessions": "long", "orders": "long"})


def _all_keys(sessions: DataFrame, key_name: str, n: int) -> DataFrame:
    """Every key 1..n, so a calendar bucket without activity still shows 0."""
    return sessions.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias(key_name))


def seasonality_weekday(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion per ISO weekday (1 = Monday)."""
    a = _activity_by(sessions, orders, "day_of_week", lambda d: (F.weekday(d) + 1).cast("int"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return (
        _all_keys(sessions, "day_of_week", 7)
        .join(a, "day_of_week", "left")
        .select(
            "day_of_week",
            F.element_at(names, F.col("day_of_week")).alias("day_name"),
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        )
        .withColumn("conversion", ratio("orders", "sessions"))
    )


def seasonality_month(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion per calendar month, all years pooled."""
    a = _activity_by(sessions, orders, "month", lambda d: F.month(d).cast("int"))
    return (
        _all_keys(sessions, "month", 12)
        .join(a, "month", "left")
        .select(
            "month",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        )
        .withColumn("conversion", ratio("orders", "sessions"))
    )


def category_rolling_12m(fact: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Monthly revenue per category over the twelve months ending with
    as_of's month, zero-filled, with a trailing twelve-month sum.

    Months are indexed as integers, so the trailing sum is a range frame of
    eleven months back; the months before the twelve shown feed the sums
    and are cut afterwards. A category without sales in these months shows
    zeros. Its monthly sums come together in one map, which the calendar bounds.
    """
    a = as_date(as_of)
    last_i = month_index(a)
    monthly = (
        fact.where(F.col("date") <= a)
        .groupBy("category", month_index(F.col("date")).alias("i"))
        .agg(F.sum("line_revenue").alias("revenue"))
    )
    by_month = monthly.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("i", "revenue"))).alias("months"))
    w = Window.partitionBy("category").orderBy("i").rangeBetween(-11, 0)
    filled = by_month.select("category", "months", F.explode(F.sequence(last_i - 22, last_i)).alias("i")).select(
        "category", "i", zero_money(F.try_element_at("months", F.col("i"))).alias("revenue")
    )
    return (
        filled.withColumn("revenue_12m", zero_money(F.sum("revenue").over(w)))
        .where(F.col("i") > last_i - 12)
        .select("category", F.make_date((F.col("i") / 12).cast("int"), (F.col("i") % 12 + 1).cast("int"), F.lit(1)).alias("month"), "revenue", "revenue_12m")
    )


def _ytd_with_growth(fact: DataFrame, as_of, keys: Sequence[str]) -> DataFrame:
    s = period_sums(fact, as_of, keys)
    return s.select(
        *keys,
        "revenue",
        "prior_revenue",
        growth("revenue", "prior_revenue").alias("revenue_growth"),
        "gross_profit",
        "prior_gross_profit",
        growth("gross_profit", "prior_gross_profit").alias("gross_profit_growth"),
    )


def state_profit_ytd(fact: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Year-to-date revenue and gross profit per ship-to state (as stored,
    NULL left out), with growth against the same span a year earlier."""
    return _ytd_with_growth(fact.where(F.col("state").isNotNull()), as_of, ["state"])


def product_ytd(fact: DataFrame, products: DataFrame, as_of="2025-09-30") -> DataFrame:
    """Year-to-date revenue and gross profit of every product sold in either
    period, with growth: the hero-product view behind bundles and placement."""
    names = products.select("product_id", "product_name", "category")
    return _ytd_with_growth(fact, as_of, ["product_id"]).join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "revenue",
        "prior_revenue",
        "revenue_growth",
        "gross_profit",
        "prior_gross_profit",
        "gross_profit_growth",
    )


def category_cross_sell(fact: DataFrame) -> DataFrame:
    """Customers who first bought in one category and on a later day in another.

    Purchases are first reduced to each customer's first day per category, so
    a customer's pairs are bounded by the number of categories.
    """
    category = F.lower(outer_trimmed("category"))
    first = (
        fact.select("customer_id", category.alias("category"), "date")
        .where(F.col("category") != "")
        .groupBy("customer_id", "category")
        .agg(F.min("date").alias("first_date"))
    )
    buyers = first.groupBy(F.col("category").alias("from_category")).agg(F.count(F.lit(1)).alias("from_customers"))
    visits = first.groupBy("customer_id").agg(F.collect_list(F.struct("category", "first_date")).alias("visits"))
    return (
        visits.select("visits", F.explode("visits").alias("a"))
        .select("a", F.explode("visits").alias("b"))
        .where(F.col("b.first_date") > F.col("a.first_date"))
        .groupBy(F.col("a.category").alias("from_category"), F.col("b.category").alias("to_category"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(buyers, "from_category")
        .select("from_category", "to_category", "customers", "from_customers", ratio("customers", "from_customers").alias("share"))
    )
