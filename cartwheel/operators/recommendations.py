"""Products to recommend to each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.products import product_affinity_pairs
from cartwheel.operators.segments import as_date
from cartwheel.operators.spreading import spread_by

#: Companions of each product that speak for themselves to its buyers.
COMPANIONS = 20


def companions(history: DataFrame, buyers: DataFrame, most: int = COMPANIONS) -> DataFrame:
    """Products that a product's buyers hold more often than chance: (product_id, other, excess).

    The excess is a share of the product's buyers. It stands at the lower end of its
    error, two standard deviations down, so that pairs seen a few times don't count.
    """
    pairs = product_affinity_pairs(history.select(F.col("customer_id").alias("order_id"), "product_id"))
    beyond = F.col("orders") - F.col("orders") / F.col("lift") - 2 * F.sqrt("orders")
    found = pairs.withColumn("beyond", beyond).where("beyond > 0")
    both = found.selectExpr("product_a AS product_id", "product_b AS other", "beyond").unionAll(
        found.selectExpr("product_b AS product_id", "product_a AS other", "beyond")
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("beyond"), "other")
    kept = both.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    return kept.join(buyers, "product_id").select("product_id", "other", (F.col("beyond") / F.col("buyers")).alias("excess"))


def product_recommendations(fact: DataFrame, products: DataFrame, cutoff="2025-06-30", k: int = 10) -> DataFrame:
    """The k products that each customer is likeliest to buy next, of those not bought up to the cutoff.

    A product's score is its share of all customers, plus the mean excess that the
    customer's own products give it. A customer with n products needs only the n + k
    most popular ones and the companions as candidates: k of these are always new, and
    no other product scores higher. Only products of the catalogue are recommended.

    Candidates are many times as many as purchases. They are made, added up and ranked
    where their customer's purchases are, and only lists of products are sent around.
    """
    history = fact.where(F.col("date") <= as_date(cutoff)).select("customer_id", "product_id").distinct()
    buyers = history.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    # This window runs over products.
    popular = buyers.join(products.select("product_id").distinct(), "product_id").select(
        "product_id", "buyers", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id")).alias("place")
    )
    total = history.select("customer_id").distinct().agg(F.count(F.lit(1))).scalar()

    own = spread_by(history, "customer_id", fact.count()).withColumn("bought", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))
    customers = own.select("customer_id", "bought").distinct()
    places = customers.select("customer_id", "bought", F.explode(F.sequence(F.lit(1), (F.col("bought") + k).cast("int"))).alias("place"))
    leading = places.join(F.broadcast(popular), "place").select("customer_id", "product_id", "bought", F.lit(0.0).alias("excess"), F.lit(False).alias("had"))
    voted = own.join(F.broadcast(companions(history, buyers)), "product_id").select("customer_id", "other", "bought", "excess", F.lit(False))
    had = own.select("customer_id", "product_id", "bought", F.lit(0.0), F.lit(True))
    offered = leading.unionAll(voted).unionAll(had).groupBy("customer_id", "product_id").agg(
        (F.sum("excess") / F.max("bought")).alias("excess"), F.bool_or("had").alias("had")
    )
    # Rounded, so that the order in which excesses were added up can't decide between equals.
    score = F.round(F.col("buyers") / total + F.col("excess"), 12)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    new = offered.where(~F.col("had")).join(F.broadcast(popular), "product_id")
    ranked = new.withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("customer_id", "rank", "product_id")
