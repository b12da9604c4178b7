"""Jobs for the reports and marketing analyses.

Each ``run_*`` takes a SparkSession and the directory of raw tables and
returns the report as a DataFrame (reports are read, not stored). Default
parameters are the reporting date 2025-09-30 and the marts' thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import marketing as mk
from cartwheel.operators import products as pd
from cartwheel.operators import reports as rp
from cartwheel.operators.cleaning import clean_orders
from cartwheel.operators.dashboard import check_subset_totals, sales_cube
from cartwheel.operators.journeys import channel_removal_effects, conversion_paths
from cartwheel.operators.marts import campaign_orders, order_line_fact
from cartwheel.operators.recommendations import product_recommendations
from cartwheel.operators.refunds import refunded_orders, unmatched_refunds
from cartwheel.operators.segments import customer_segments, order_segments
from cartwheel.operators.shifts import sales_shift_alerts
from cartwheel.plans.incremental import HEADER_COLUMNS
from cartwheel.plans.marts import (
    AS_OF,
    cleaned_orders,
    campaign_daily_summary_of,
    campaign_performance_daily_of,
)
from cartwheel.sources.published import new_folder, publish
from cartwheel.sources.sinks import output_path, write_named
from cartwheel.sources.tables import ShopTables


def _fact(t: ShopTables) -> DataFrame:
    """The order-line fact without segments."""
    return order_line_fact(t.order_lines, clean_orders(t.shop_orders), None, t.shop_products)


def _ytd_fact(t: ShopTables, as_of) -> DataFrame:
    """The fact without segments, of the current and prior year-to-date periods only.

    Order headers are filtered to the two periods before any join.
    """
    header = clean_orders(t.shop_orders).where(rp.ytd_period("order_date", as_of).isNotNull())
    return order_line_fact(t.order_lines, header, None, t.shop_products)


def run_sales_ytd(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.sales_ytd(_ytd_fact(ShopTables(spark, source), as_of), as_of)


def run_category_ytd(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.category_ytd(_ytd_fact(ShopTables(spark, source), as_of), as_of)


def run_top_products_by_category(spark: SparkSession, source: str, as_of=AS_OF, metric="revenue", k=5) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.top_products_by_category(_ytd_fact(t, as_of), t.shop_products, as_of, metric, k)


def run_top_states(spark: SparkSession, source: str, as_of=AS_OF, metric="revenue", k=7) -> DataFrame:
    return rp.top_states(_ytd_fact(ShopTables(spark, source), as_of), as_of, metric, k)


def run_state_category_profit_mix(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.state_category_profit_mix(_ytd_fact(ShopTables(spark, source), as_of), as_of)


def run_regional_index(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.regional_index(_fact(t), t.shop_customers)


def run_segment_ytd(spark: SparkSession, source: str, as_of=AS_OF, engage_days: int = 90) -> DataFrame:
    """Labels come from every clean order, as they depend on the whole history."""
    t = ShopTables(spark, source)
    orders = cleaned_orders(t)
    header = orders.where(rp.ytd_period("order_date", as_of).isNotNull())
    return rp.segment_ytd(order_line_fact(t.order_lines, header, order_segments(orders, engage_days), t.shop_products), as_of)


def run_segment_month_yoy(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    seg = order_segments(clean_orders(ShopTables(spark, source).shop_orders))
    return rp.segment_month_yoy(seg, as_of)


def run_repeat_purchase_timing(spark: SparkSession, source: str, exclude: DataFrame | None = None) -> DataFrame:
    """``exclude`` holds the order_ids to leave out, such as refunded orders."""
    return rp.repeat_purchase_timing(clean_orders(ShopTables(spark, source).shop_orders), exclude)


def run_monthly_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    return rp.monthly_sales_trend(_fact(ShopTables(spark, source)))


def run_daily_kpis(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.daily_kpis(t.web_sessions, clean_orders(t.shop_orders))


def run_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return rp.cohort_retention(clean_orders(ShopTables(spark, source).shop_orders))


def run_customer_value_summary(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.customer_value_summary(clean_orders(t.shop_orders), t.order_lines)


def run_product_performance(spark: SparkSession, source: str) -> DataFrame:
    return rp.product_performance(_fact(ShopTables(spark, source)))


def run_segment_mix_monthly(spark: SparkSession, source: str) -> DataFrame:
    orders = clean_orders(ShopTables(spark, source).shop_orders)
    return rp.segment_mix_monthly(order_segments(orders), orders)


def run_customer_segment_snapshots(spark: SparkSession, source: str, until=AS_OF) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.customer_segment_snapshots(t.shop_customers, clean_orders(t.shop_orders), until)


def run_discount_depth_by_category(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.discount_depth_by_category(t.order_lines, clean_orders(t.shop_orders), t.shop_products)


def run_traffic_by_channel_bucket(spark: SparkSession, source: str) -> DataFrame:
    return rp.traffic_by_channel_bucket(ShopTables(spark, source).web_sessions)


def run_channel_conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.channel_conversion_funnel(t.web_sessions, clean_orders(t.shop_orders))


def run_seasonality_weekday(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.seasonality_weekday(t.web_sessions, clean_orders(t.shop_orders))


def run_seasonality_month(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.seasonality_month(t.web_sessions, clean_orders(t.shop_orders))


def run_channel_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    return mk.channel_revenue_share(campaign_performance_daily_of(ShopTables(spark, source)))


def run_campaign_efficiency(spark: SparkSession, source: str) -> DataFrame:
    return mk.campaign_efficiency(campaign_performance_daily_of(ShopTables(spark, source)))


def run_channel_efficiency(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    orders = clean_orders(t.shop_orders)
    return mk.channel_efficiency(t.channel_spend, orders, order_segments(orders))


def _attributed(t: ShopTables, window_days: int = 30) -> DataFrame:
    return mk.last_touch_attribution(clean_orders(t.shop_orders), t.web_sessions, window_days)


def run_last_touch_attribution(spark: SparkSession, source: str, window_days: int = 30) -> DataFrame:
    return _attributed(ShopTables(spark, source), window_days)


def run_attribution_by_segment(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    orders = clean_orders(t.shop_orders)
    return mk.attribution_by_segment(_attributed(t), order_segments(orders), orders)


def run_attribution_by_geo(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return mk.attribution_by_geo(_attributed(t), clean_orders(t.shop_orders))


def run_attribution_vs_order_tag(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return mk.attribution_vs_order_tag(clean_orders(t.shop_orders), _attributed(t))


def run_winback_schedule(
    spark: SparkSession, source: str, as_of=AS_OF, offsets: Sequence[int] = (60, 90, 120, 150), engage_days: int = 180
) -> DataFrame:
    t = ShopTables(spark, source)
    segs = customer_segments(t.shop_customers, clean_orders(t.shop_orders), as_of, engage_days=engage_days)
    return mk.winback_schedule(segs, as_of, offsets)


def run_new_customer_definitions(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    orders = clean_orders(t.shop_orders)
    seg = order_segments(orders)
    return mk.new_customer_definitions(
        campaign_orders(orders), campaign_daily_summary_of(t), campaign_performance_daily_of(t, seg), seg
    )


def run_mart_revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    t = ShopTables(spark, source)
    return mk.mart_revenue_reconciliation(
        clean_orders(t.shop_orders), t.order_lines, campaign_daily_summary_of(t), campaign_performance_daily_of(t)
    )


def run_category_cross_sell(spark: SparkSession, source: str) -> DataFrame:
    return rp.category_cross_sell(_fact(ShopTables(spark, source)))


def run_category_rolling_12m(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.category_rolling_12m(_fact(ShopTables(spark, source)), as_of)


def run_state_profit_ytd(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return rp.state_profit_ytd(_ytd_fact(ShopTables(spark, source), as_of), as_of)


def run_product_ytd(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    t = ShopTables(spark, source)
    return rp.product_ytd(_ytd_fact(t, as_of), t.shop_products, as_of)


def run_refunded_orders(spark: SparkSession, source: str) -> DataFrame:
    """Writes refunds without a clean order to the table ``unmatched_refunds``."""
    t = ShopTables(spark, source)
    orders = cleaned_orders(t)
    write_named(unmatched_refunds(t.order_refunds, orders), "unmatched_refunds")
    return refunded_orders(t.order_refunds, orders)


def run_reorder_curve(spark: SparkSession, source: str, as_of=AS_OF, exclude: DataFrame | None = None) -> DataFrame:
    """``exclude`` holds the order_ids to leave out, such as refunded orders."""
    return rp.reorder_curve(clean_orders(ShopTables(spark, source).shop_orders), as_of, exclude)


def run_campaign_spend_pacing(spark: SparkSession, source: str, as_of=AS_OF, band: str = "0.1") -> DataFrame:
    t = ShopTables(spark, source)
    return mk.campaign_spend_pacing(t.shop_campaigns, t.campaign_budgets, t.campaign_spend, as_of, band)


def run_acquisition_payback(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    t = ShopTables(spark, source)
    return mk.acquisition_payback(t.campaign_spend, cleaned_orders(t), as_of)


def run_conversion_paths(spark: SparkSession, source: str, window_days: int = 30) -> DataFrame:
    t = ShopTables(spark, source)
    return conversion_paths(cleaned_orders(t), t.web_sessions, window_days)


def run_channel_removal_effects(spark: SparkSession, source: str, window_days: int = 30) -> DataFrame:
    t = ShopTables(spark, source)
    return channel_removal_effects(cleaned_orders(t), t.web_sessions, window_days)


def run_product_affinity_pairs(spark: SparkSession, source: str) -> DataFrame:
    return pd.product_affinity_pairs(_fact(ShopTables(spark, source)))


def run_product_demand_forecast(spark: SparkSession, source: str, cutoff="2025-06-30") -> DataFrame:
    return pd.product_demand_forecast(_fact(ShopTables(spark, source)), cutoff)


def run_markdown_effect(spark: SparkSession, source: str, calendar: DataFrame | None = None) -> DataFrame:
    """``calendar`` holds the markdowns (product_id, start_date); a stand-in takes its place when there is none."""
    t = ShopTables(spark, source)
    return pd.markdown_effect(_fact(t), t.shop_products, calendar if calendar is not None else pd.markdown_calendar(t.shop_products))


def run_sales_shift_alerts(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    return sales_shift_alerts(_fact(ShopTables(spark, source)), as_of)


def run_product_recommendations(spark: SparkSession, source: str, cutoff="2025-06-30", k: int = 10) -> DataFrame:
    t = ShopTables(spark, source)
    # Read several times, so the fact's joins are run once.
    sold = _fact(t).select("customer_id", "product_id", "date").checkpoint()
    return product_recommendations(sold, t.shop_products, cutoff, k)


def dashboard_extract(spark: SparkSession, source: str, output: str, engage_days: int = 90) -> DataFrame:
    """Nightly extract for the dashboard: replaces the table at ``output`` if the subtotals agree.

    If they don't, the run fails and the table published before stays.
    """
    t = ShopTables(spark, source)
    orders = cleaned_orders(t, HEADER_COLUMNS)
    folder = new_folder(output)
    fact = order_line_fact(t.order_lines, orders, order_segments(orders, engage_days), t.shop_products)
    sales_cube(fact).write.parquet(folder)
    written = spark.read.parquet(folder)
    check_subset_totals(written)
    publish(spark, output, folder)
    return written


def run_dashboard_extract(spark: SparkSession, source: str) -> DataFrame:
    return dashboard_extract(spark, source, output_path(spark, "dashboard_extract"))
