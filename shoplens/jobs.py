"""One job per report: open the stored tables in a folder and return the report.

Each job takes a Spark session and the folder holding ``<table>.parquet`` for the
shop's tables, or the name of a catalog database that holds them, and returns a lazy
DataFrame; the caller decides whether to show, collect or write it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import audit, board, estimates, experiments, funnels, products, propensity, summary, traffic, visitors
from shoplens.session import job_root
from shoplens.sources import load
from shoplens.sources.catalog import publish_shop as storefront_catalog
from shoplens.sources.catalog import save_table
from shoplens.sources.normalize import publish_normalized as storefront_normalized
from shoplens.sources.tables import ShopTables, shop_tables, table_path
from shoplens.streaming import jobs as streams


def _report(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The plan as a job over a folder of tables, or over a catalog database given by name.

    The job takes the plan's further arguments by name, such as the ids that bound a test.
    """

    def job(spark: SparkSession, source: str, **options) -> DataFrame:
        return plan(shop_tables(spark, source), **options)

    job.__name__, job.__doc__ = plan.__name__, plan.__doc__
    return job


session_channels = _report(traffic.session_channels)
monthly_source_conversion = _report(traffic.monthly_source_conversion)
monthly_conversion = _report(traffic.monthly_conversion)
monthly_campaign_split = _report(traffic.monthly_campaign_split)
monthly_device_split = _report(traffic.monthly_device_split)
monthly_nonbrand_device_split = _report(traffic.monthly_nonbrand_device_split)
monthly_channel_sessions = _report(traffic.monthly_channel_sessions)
traffic_source_profile = _report(traffic.traffic_source_profile)
quarterly_volume = _report(traffic.quarterly_volume)
quarterly_efficiency = _report(traffic.quarterly_efficiency)
monthly_efficiency = _report(traffic.monthly_efficiency)
quarterly_volume_flagged = _report(traffic.quarterly_volume_flagged)
quarterly_channel_orders = _report(traffic.quarterly_channel_orders)
quarterly_channel_conversion = _report(traffic.quarterly_channel_conversion)
quarterly_channel_scorecard = _report(traffic.quarterly_channel_scorecard)
quarterly_device_conversion = _report(traffic.quarterly_device_conversion)
monthly_repeat_conversion = _report(traffic.monthly_repeat_conversion)
conversion_change_points = _report(traffic.conversion_change_points)

monthly_product_margin = _report(products.monthly_product_margin)
monthly_product_sales = _report(products.monthly_product_sales)
quarterly_product_margin = _report(products.quarterly_product_margin)
product_launch_impact = _report(products.product_launch_impact)
quarterly_cross_sell = _report(products.quarterly_cross_sell)
monthly_net_margin = _report(products.monthly_net_margin)
sales_seasonality = _report(products.sales_seasonality)
refund_spikes = _report(products.refund_spikes)
basket_rules = _report(products.basket_rules)

pageview_step_flags = _report(funnels.pageview_step_flags)
session_step_flags = _report(funnels.session_step_flags_as_written)
funnel_step_counts = _report(funnels.funnel_step_counts)
funnel_click_rates = _report(funnels.funnel_click_rates)
funnel_step_counts_corrected = _report(funnels.funnel_step_counts_corrected)
funnel_click_rates_corrected = _report(funnels.funnel_click_rates_corrected)
session_funnel_flags = _report(funnels.session_funnel_flags)
landing_pages = _report(funnels.landing_pages)
landing_page_funnel = _report(funnels.landing_page_funnel)
landing_page_funnel_rates = _report(funnels.landing_page_funnel_rates)
landing_page_monthly_conversion = _report(funnels.landing_page_monthly_conversion)
monthly_page_clickthrough = _report(funnels.monthly_page_clickthrough)
ordered_funnel = _report(funnels.ordered_funnel)

first_test_pageview = _report(experiments.first_test_pageview)
test_first_pageviews = _report(experiments.test_first_pageviews)
test_landing_pages = _report(experiments.test_landing_pages)
test_session_orders = _report(experiments.test_session_orders)
landing_page_conversion = _report(experiments.landing_page_conversion)
last_control_session = _report(experiments.last_control_session)
sessions_since_test = _report(experiments.sessions_since_test)
landing_test_lift = _report(experiments.landing_test_lift)
billing_exposures = _report(experiments.billing_exposures)
billing_revenue_per_session = _report(experiments.billing_revenue_per_session)
billing_views_past_month = _report(experiments.billing_views_past_month)
billing_revenue_corrected = _report(experiments.billing_revenue_corrected)
billing_test_lift = _report(experiments.billing_test_lift)
billing_test_significance = _report(experiments.billing_test_significance)
billing_version_monthly = _report(experiments.billing_version_monthly)
billing_lift_interval = _report(experiments.billing_lift_interval)

approx_quarterly_volume = _report(estimates.approx_quarterly_volume)
approx_monthly_channel_sessions = _report(estimates.approx_monthly_channel_sessions)
approx_monthly_page_sessions = _report(estimates.approx_monthly_page_sessions)

page_transitions = _report(visitors.page_transitions)
quarterly_channel_attribution = _report(visitors.quarterly_channel_attribution)
visitor_cohorts = _report(visitors.visitor_cohorts)
purchase_propensity = _report(propensity.purchase_propensity)


# The database of tables that several reports start from.
FACTS = "storefront_facts"


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session, written sorted by session id so that a lookup by id reads few files."""
    rows = traffic.session_outcomes(shop_tables(spark, data_dir))
    key = "website_session_id"
    return save_table(rows.repartitionByRange(key).sortWithinPartitions(key), FACTS, "session_outcomes")


def product_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of the products page, stored for the reports built on them."""
    return save_table(products.product_page_views(shop_tables(spark, data_dir)), FACTS, "product_page_views")


def monthly_product_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_clickthrough_from(product_page_views(spark, data_dir), shop_tables(spark, data_dir))


def primary_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent orders with their lead product, stored for the cross-sell reports."""
    return save_table(products.primary_product_orders(shop_tables(spark, data_dir)), FACTS, "primary_product_orders")


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.cross_sell_pairs_from(primary_product_orders(spark, data_dir), shop_tables(spark, data_dir))


def cross_sell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.cross_sell_matrix_from(primary_product_orders(spark, data_dir), shop_tables(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str, database: str = FACTS) -> DataFrame:
    """Build the per-session summary, write it to a catalog database and return it."""
    return summary.write_session_summary(shop_tables(spark, data_dir), database)


def storefront_load(spark: SparkSession, data_dir: str, database: str = "storefront_clean") -> DataFrame:
    """Load the raw tables into clean and quarantine tables in a catalog database."""
    return load.load_tables(spark, data_dir, database)


def storefront_audit(spark: SparkSession, data_dir: str, database: str = "storefront_audit") -> DataFrame:
    """Check the tables against each other; all failing rows are written to a catalog database."""
    return audit.storefront_audit(shop_tables(spark, data_dir), database)


def mid_course_report(
    spark: SparkSession, data_dir: str, database: str = "mid_course_report", first_pageview_id: int | None = None, last_session_id: int | None = None
) -> DataFrame:
    """Write every mid-course analysis to a catalog database; one row per table."""
    return board.mid_course_report(shop_tables(spark, data_dir), database, first_pageview_id, last_session_id)


def final_report(spark: SparkSession, data_dir: str, database: str = "final_report") -> DataFrame:
    """Write every final-report analysis to a catalog database; one row per table."""
    return board.final_report(shop_tables(spark, data_dir), database)


def streaming_quarterly_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read what is new in sessions and orders as streams; return the quarterly figures over all of it."""
    root = job_root(spark, "streaming_quarterly_efficiency", data_dir)
    return streams.streaming_quarterly_efficiency(
        spark, table_path(data_dir, "website_sessions"), table_path(data_dir, "shop_orders"), root
    )


def streaming_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read what is new in the pageviews as a stream; return monthly views and sessions per page over all of it."""
    root = job_root(spark, "streaming_page_views", data_dir)
    return streams.streaming_page_views(spark, table_path(data_dir, "website_pageviews"), root)


def streaming_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read what is new in sessions, pageviews and orders as streams; return the carts not bought so far."""
    root = job_root(spark, "streaming_abandoned_carts", data_dir)
    names = ("website_sessions", "website_pageviews", "shop_orders")
    return streams.streaming_abandoned_carts(spark, *[table_path(data_dir, name) for name in names], root)
