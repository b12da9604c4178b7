"""Refunds and exchanges, matched to the orders they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import money
from cartwheel.operators.reports import zero_money


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Each refund once (re-sent copies share the refund_id)."""
    return refunds.dropDuplicates(["refund_id"])


def refunded_orders(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean orders with a refund or exchange, and their revenue net of refunds.

    Every refund row counts, whatever its kind, amount or date. Refunds are summed
    per order before the join. The order_ids are those that repeat-purchase timing
    can leave out.
    """
    per_order = distinct_refunds(refunds).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("refunds"),
        zero_money(F.sum("amount")).alias("refunded"),
        F.min("refund_date").alias("first_refund_date"),
    )
    return orders.select("order_id", "revenue").join(per_order, "order_id").select(
        "order_id", "refunds", "refunded", money(F.col("revenue") - F.col("refunded")).alias("net_revenue"), "first_refund_date"
    )


def unmatched_refunds(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Refunds without an order, or of one that isn't among the clean orders."""
    return distinct_refunds(refunds).join(orders.select("order_id"), "order_id", "left_anti")
