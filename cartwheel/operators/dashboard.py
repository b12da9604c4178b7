"""Sales with every subtotal, for filtered views of an interactive dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import blank_to_null, outer_trimmed
from cartwheel.operators.cleaning import normalize_code
from cartwheel.operators.reports import zero_money
from cartwheel.operators.spreading import spread_by
from cartwheel.sources.sinks import checkpoint_root

DIMENSIONS = ("month", "category", "state", "segment")


def sales_cube(fact: DataFrame) -> DataFrame:
    """Sales for each subset of month, category, state and segment. NULL in one of these means all its values.

    Only an order's category varies between its rows. Its orders are therefore counted by
    adding up: one for each category where a row of the result has a category, else one
    in all. Only customers must be told apart for each subset, so no sums are shuffled with them.
    """

    def known(value: Column) -> Column:
        return F.coalesce(blank_to_null(value), F.lit("unknown"))

    rows = fact.select(
        "order_id",
        "customer_id",
        F.trunc("date", "month").alias("month"),
        known(F.lower(outer_trimmed("category"))).alias("category"),
        known(normalize_code("state")).alias("state"),
        "segment",
        "units",
        "line_revenue",
        "line_gross_profit",
    )
    sums = {"revenue": "line_revenue", "gross_profit": "line_gross_profit", "units": "units"}
    # Both windows take the rows as they are sorted once, in the tasks where the fact's joins have gathered each order.
    part = ("category", "customer_id", "month", "state", "segment")
    in_category = F.row_number().over(Window.partitionBy("order_id", *part).orderBy("category")) == 1
    in_all = F.row_number().over(Window.partitionBy("order_id").orderBy(*part)) == 1
    # Read for the sums, for the customers and to count them, so the fact's joins are run once.
    checkpoint_root(fact.sparkSession)
    marked = rows.withColumns({"in_category": in_category.cast("int"), "in_all": in_all.cast("int")}).drop("order_id").checkpoint()
    cells = marked.groupBy(*DIMENSIONS).agg(
        *(F.sum(c).alias(name) for name, c in sums.items()), *(F.sum(c).alias(c) for c in ("in_category", "in_all"))
    )
    subset = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))).alias("subset")
    shown = {d: F.col("subset").bitwiseAND(1 << i) != 0 for i, d in enumerate(DIMENSIONS)}
    values = [F.when(shown[d], F.col(d)).alias(d) for d in DIMENSIONS]
    # A customer's rows for all subsets are made and told apart in one task; only counts leave it.
    buyers = spread_by(marked.select("customer_id", *DIMENSIONS).distinct(), "customer_id", marked.count())
    customers = buyers.select("*", subset).select("customer_id", "subset", *values).distinct()
    orders = F.when(shown["category"], F.col("in_category")).otherwise(F.col("in_all")).alias("orders")
    totals = cells.select("*", subset).select("subset", *values, *sums, orders)
    return customers.unionByName(totals, allowMissingColumns=True).groupBy("subset", *DIMENSIONS).agg(
        zero_money(F.sum("revenue")).alias("revenue"),
        zero_money(F.sum("gross_profit")).alias("gross_profit"),
        F.sum("units").cast("long").alias("units"),
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("customers"),
    ).drop("subset")


def check_subset_totals(cube: DataFrame) -> None:
    """Fails unless every subset of the dimensions has the same total revenue."""
    subset = [F.col(d).isNull().alias(d) for d in DIMENSIONS]
    totals = cube.groupBy(*subset).agg(F.sum("revenue").alias("revenue"))
    subsets, least, most = totals.agg(F.count(F.lit(1)), F.min("revenue"), F.max("revenue")).first()
    if least != most or subsets not in (0, 2 ** len(DIMENSIONS)):
        raise ValueError(f"not published, as the subtotals' revenue lies between {least} and {most} in {subsets} subsets")
