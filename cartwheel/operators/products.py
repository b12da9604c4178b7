"""Products bought together, demand forecasts and the effect of markdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import outer_trimmed, ratio
from cartwheel.operators.segments import as_date

#: Products of one order that one task pairs with as many others.
BASKET_PART = 500
#: Months of sales that the demand forecast learns from, and the latest of them that set the level of all sales.
HISTORY_MONTHS = 24
LEVEL_MONTHS = 6


def product_affinity_pairs(fact: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of products bought in the same order, with support and lift.

    Every order counts with all its products. One with very many is cut into parts,
    and each two parts are paired up in a task of their own.
    """
    baskets = fact.select("order_id", "product_id").distinct()
    parts = F.ceil(F.col("products") / basket_part)
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    cut = baskets.join(sizes, "order_id").select("order_id", "product_id", parts.alias("parts"))
    own = cut.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    others = cut.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = own.join(others, ["order_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(bought.toDF(f"product_{side}", f"n_{side}"), f"product_{side}")
    lift = F.col("orders").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "orders", (F.col("orders") / total).alias("support"), lift.alias("lift"))


def product_demand_forecast(fact: DataFrame, cutoff="2025-06-30") -> DataFrame:
    """Expected units of each product in each of the three months after the cutoff.

    A product's monthly rate over two years is pulled towards the mean rate of its
    category: the less it has sold, and the more alike the category's products are,
    the further. All rates then follow the level of the latest half-year's sales.
    Only rows up to the cutoff are read.
    """
    cutoff = as_date(cutoff)

    def since(months: int) -> Column:
        return F.col("date") > F.add_months(cutoff, -months)

    sold = fact.where(F.col("date") <= cutoff).groupBy("product_id", F.lower(outer_trimmed("category")).alias("category")).agg(
        F.coalesce(F.sum(F.when(since(HISTORY_MONTHS), F.col("units"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(since(LEVEL_MONTHS), F.col("units"))), F.lit(0)).alias("latest"),
    )
    # These windows run over products.
    alike, everything = Window.partitionBy("category"), Window.partitionBy()
    rate = F.col("units") / HISTORY_MONTHS
    mean = F.avg(rate).over(alike)
    # Products of equal rates would still differ by chance, by mean / HISTORY_MONTHS; what goes beyond are real differences.
    real = F.greatest(F.coalesce(F.var_samp(rate).over(alike), F.lit(0.0)) - mean / HISTORY_MONTHS, F.lit(0.0))
    trust = F.coalesce(F.try_divide(real, real + mean / HISTORY_MONTHS), F.lit(0.0))
    level = F.coalesce(
        F.try_divide(F.sum("latest").over(everything) / LEVEL_MONTHS, F.sum("units").over(everything) / HISTORY_MONTHS), F.lit(0.0)
    )
    months = F.sequence(F.trunc(F.add_months(cutoff, 1), "month"), F.trunc(F.add_months(cutoff, 3), "month"), F.expr("interval 1 month"))
    expected = sold.select("product_id", F.greatest((mean + trust * (rate - mean)) * level, F.lit(0.0)).alias("forecast"))
    return expected.select("product_id", F.explode(months).alias("month"), "forecast")


def markdown_calendar(products: DataFrame) -> DataFrame:
    """A stand-in calendar of price tests: every fifth product is marked down once, from some day of early 2025 on."""
    start = F.date_add(F.lit("2025-01-01").cast("date"), (F.col("product_id") % 200).cast("int"))
    return products.where("product_id % 5 = 0").select("product_id", start.alias("start_date"))


def markdown_effect(fact: DataFrame, products: DataFrame, calendar: DataFrame, days: int = 28) -> DataFrame:
    """Units sold during each markdown, against what similar products without one lead to expect.

    Peers are products of the same category that no markdown touches and that sold
    half to twice as much in the days before it. Their change in sales, applied to
    the product's own earlier sales, gives the expected units.
    """
    category = F.coalesce(F.nullif(F.lower(outer_trimmed("category")), F.lit("")), F.lit(""))
    kinds = products.select("product_id", category.alias("category"))
    daily = fact.groupBy("product_id", "date").agg(F.sum("units").alias("units"))
    tests = calendar.select("product_id", "start_date")

    def sums(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Units in the days from each start date, and in as many days before it."""
        after = F.datediff("date", "start_date")
        near = (rows["product_id"] == daily["product_id"]) & after.between(-days, days - 1)
        return rows.join(daily, near, "left").select(*(rows[c] for c in keys), "units", after.alias("after")).groupBy(*keys).agg(
            F.coalesce(F.sum(F.when(F.col("after") >= 0, F.col("units"))), F.lit(0)).alias("units"),
            F.coalesce(F.sum(F.when(F.col("after") < 0, F.col("units"))), F.lit(0)).alias("units_before"),
        )

    own = sums(tests, ["product_id", "start_date"]).join(kinds, "product_id", "left").withColumn("category", F.coalesce("category", F.lit("")))
    # Sales of each possible peer around each start date on which a markdown of its category begins.
    starts = own.select("category", "start_date").distinct()
    others = kinds.join(tests, "product_id", "left_anti").join(starts, "category")
    peers = sums(others, ["category", "start_date", "product_id"]).select(
        "category", "start_date", F.col("units").alias("peer_units"), F.col("units_before").alias("peer_before")
    )
    alike = (F.col("peer_before") * 2 >= F.col("units_before")) & (F.col("peer_before") <= F.col("units_before") * 2)
    near = own.join(peers, ["category", "start_date"]).where(alike).groupBy("product_id", "start_date").agg(
        F.count(F.lit(1)).alias("peers"), F.sum("peer_units").alias("peer_units"), F.sum("peer_before").alias("peer_before")
    )
    expected = ratio(F.col("units_before") * F.col("peer_units"), "peer_before")
    return own.join(near, ["product_id", "start_date"], "left").select(
        "product_id",
        "start_date",
        F.col("units").cast("long"),
        F.col("units_before").cast("long"),
        F.coalesce("peers", F.lit(0)).cast("long").alias("peers"),
        expected.alias("expected_units"),
        ratio("units", expected).alias("effect"),
    )
