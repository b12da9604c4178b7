"""Declared schemas of the eight raw shop tables.

Tables are always read with these schemas, never with inferred ones, so a
file whose column types drift fails the read instead of silently changing
the marts' types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY_UNIT = T.DecimalType(10, 2)
MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 4)
TOTAL = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(
        ("customer_id", ID),
        ("region", T.StringType()),
        ("state", T.StringType()),
        ("signup_date", T.DateType()),
        ("first_order_date", T.DateType()),
        ("acquisition_campaign_id", ID),
    ),
    "shop_products": _schema(
        ("product_id", ID),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("base_price", MONEY_UNIT),
        ("margin_rate", RATE),
        ("base_price_original", MONEY_UNIT),
        ("price_uplift_pct", RATE),
    ),
    "shop_campaigns": _schema(
        ("campaign_id", ID),
        ("campaign_name", T.StringType()),
        ("channel", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
    "web_sessions": _schema(
        ("session_id", ID),
        ("customer_id", ID),
        ("session_date", T.DateType()),
        ("channel", T.StringType()),
        ("source", T.StringType()),
        ("medium", T.StringType()),
        ("campaign_id", ID),
    ),
    "shop_orders": _schema(
        ("order_id", ID),
        ("customer_id", ID),
        ("session_id", ID),
        ("order_date", T.DateType()),
        ("campaign_id", ID),
        ("country", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("channel", T.StringType()),
        ("source", T.StringType()),
        ("medium", T.StringType()),
        ("first_order_date", T.DateType()),
        ("is_new_customer", T.BooleanType()),
        ("items", T.IntegerType()),
        ("units", T.IntegerType()),
        ("revenue", MONEY),
        ("gross_profit", MONEY),
    ),
    "order_lines": _schema(
        ("order_id", ID),
        ("order_line_id", T.IntegerType()),
        ("product_id", ID),
        ("qty", T.IntegerType()),
        ("list_price", MONEY_UNIT),
        ("discount_rate", RATE),
        ("net_price", MONEY_UNIT),
        ("unit_cogs", MONEY_UNIT),
        ("gross_profit", MONEY),
    ),
    "campaign_spend": _schema(
        ("date", T.DateType()),
        ("channel", T.StringType()),
        ("campaign_id", ID),
        ("campaign_name", T.StringType()),
        ("spend", MONEY),
        ("spend_allocated", MONEY),
    ),
    "channel_spend": _schema(
        ("date", T.DateType()),
        ("channel", T.StringType()),
        ("spend", MONEY),
    ),
}

# Declared primary keys of the raw tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_customers": ("customer_id",),
    "shop_products": ("product_id",),
    "shop_campaigns": ("campaign_id",),
    "web_sessions": ("session_id",),
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "product_id"),
    "campaign_spend": ("date", "channel", "campaign_id"),
    "channel_spend": ("date", "channel"),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables that reports read beside the eight raw ones; the loads and checks leave them alone.
SCHEMAS |= {
    "campaign_budgets": _schema(("campaign_id", ID), ("daily_budget", MONEY)),
    "order_refunds": _schema(
        ("refund_id", ID),
        ("order_id", ID),
        ("refund_date", T.DateType()),
        ("kind", T.StringType()),
        ("amount", MONEY),
    ),
}
