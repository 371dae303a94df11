"""The two board reports, each written as one table per analysis.

The mid-course report covers traffic trends, the landing-page test and its funnel,
and the billing test; the final report covers quarterly growth, channels,
products, product-page click-through and cross-selling. Each analysis is written
to a catalog database under its own name (replacing an earlier run) and the report returns
one row per analysis with its row count.

Intermediates are written once and read back by the steps that need them: the
test's boundary ids are found once per run and passed to the later steps, and the
product-page views and recent orders are stored before the reports built on them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.operators.experiments import fixed_boundary, projected_lift
from shoplens.plans import experiments, funnels, products, traffic
from shoplens.plans.defaults import CONTROL_PAGE, TEST_PAGE
from shoplens.sources.catalog import save_table
from shoplens.sources.tables import ShopTables

REPORT_ROWS = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())]
)

# Reports whose rows are sorted; each is small (one row per period), so it is written
# as a single file and keeps its order when read back in file order.
SORTED = {
    "quarterly_volume",
    "quarterly_volume_flagged",
    "quarterly_efficiency",
    "quarterly_channel_orders",
    "quarterly_channel_conversion",
    "monthly_product_margin",
}


# Reports written at the same time within one stage; each is a separate Spark job.
PARALLEL_WRITES = 4


def _write(database: str, name: str, df: DataFrame) -> tuple[DataFrame, int]:
    if name in SORTED:
        df = df.coalesce(1)
    stored = save_table(df, database, name)
    return stored, stored.count()


def _stage(database: str, builds: dict[str, Callable[[], DataFrame]], counts: dict[str, int]) -> dict[str, DataFrame]:
    """Build and write independent reports concurrently; their stored tables by name."""
    def run(name: str) -> tuple[str, DataFrame, int]:
        stored, rows = _write(database, name, builds[name]())
        return name, stored, rows

    out: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for name, stored, rows in pool.map(run, builds):
            out[name] = stored
            counts[name] = rows
    return out


def _single(df: DataFrame, col: str):
    row = df.select(col).first()
    return None if row is None else row[col]


def _summary(t: ShopTables, order: list[str], counts: dict[str, int]) -> DataFrame:
    return t.spark.createDataFrame([(name, counts[name]) for name in order], REPORT_ROWS)


MID_COURSE = [
    "monthly_source_conversion", "monthly_campaign_split", "monthly_device_split",
    "monthly_channel_sessions", "monthly_conversion", "first_test_pageview", "test_first_pageviews",
    "test_landing_pages", "test_session_orders", "landing_page_conversion", "last_control_session",
    "sessions_since_test", "landing_test_lift", "pageview_step_flags", "session_step_flags",
    "funnel_step_counts", "funnel_click_rates", "billing_exposures", "billing_revenue_per_session",
    "billing_views_past_month", "billing_test_lift",
]

FINAL = [
    "quarterly_volume", "quarterly_volume_flagged", "quarterly_efficiency", "quarterly_channel_orders",
    "quarterly_channel_conversion", "monthly_product_margin", "product_page_views",
    "monthly_product_clickthrough", "primary_product_orders", "cross_sell_pairs", "cross_sell_matrix",
]

END_COL = "most_recent_gsearch_nonbrand_home_pageview"


def mid_course_report(
    t: ShopTables,
    database: str,
    first_pageview_id: int | None = None,
    last_session_id: int | None = None,
) -> DataFrame:
    """Write every analysis of the mid-course report; one row per table written.

    The test's first lander view and last control session are derived from the data
    in this run unless given explicitly. Reports run in stages: those in a stage are
    independent and written concurrently, and later stages read the stored tables
    of earlier ones.
    """
    counts: dict[str, int] = {}

    def start() -> DataFrame:
        if first_pageview_id is None:
            return experiments.first_test_pageview(t)
        return fixed_boundary(t.pageviews, first_pageview_id, "first_test_pv")

    def end() -> DataFrame:
        if last_session_id is None:
            return experiments.last_control_session(t)
        return fixed_boundary(t.sessions, last_session_id, END_COL)

    first = _stage(database, {
        "monthly_source_conversion": lambda: traffic.monthly_source_conversion(t),
        "monthly_campaign_split": lambda: traffic.monthly_campaign_split(t),
        "monthly_device_split": lambda: traffic.monthly_device_split(t),
        "monthly_channel_sessions": lambda: traffic.monthly_channel_sessions(t),
        "monthly_conversion": lambda: traffic.monthly_conversion(t),
        "first_test_pageview": start,
        "last_control_session": end,
        "pageview_step_flags": lambda: funnels.pageview_step_flags(t),
        "session_step_flags": lambda: funnels.session_step_flags_as_written(t),
        "billing_exposures": lambda: experiments.billing_exposures(t),
        "billing_views_past_month": lambda: experiments.billing_views_past_month(t),
        "billing_test_lift": lambda: experiments.billing_test_lift(t),
    }, counts)

    first_id = _single(first["first_test_pageview"], "first_test_pv")
    if first_id is None:
        # The lander was never viewed: the test has no sessions.
        landing = t.with_tables(website_pageviews=t.pageviews.filter("false"))
        first_id = 0
    else:
        landing = t
    last_id = _single(first["last_control_session"], END_COL)

    def since() -> DataFrame:
        if last_id is None:
            # No control session: nothing follows it, so no session counts as since the test.
            return t.spark.range(1).selectExpr("CAST(0 AS BIGINT) AS sessions_since_test")
        return experiments.sessions_since_test(t, int(last_id))
    second = _stage(database, {
        "test_first_pageviews": lambda: experiments.test_first_pageviews(landing, first_id),
        "test_landing_pages": lambda: experiments.test_landing_pages(landing, first_id),
        "test_session_orders": lambda: experiments.test_session_orders(landing, first_id),
        "sessions_since_test": since,
        "funnel_step_counts": lambda: funnels.counts_from_flags(first["session_step_flags"]),
        "billing_revenue_per_session": lambda: experiments.billing_revenue_from_exposures(
            first["billing_exposures"]
        ),
    }, counts)
    third = _stage(database, {
        "landing_page_conversion": lambda: experiments.conversion_from_orders(second["test_session_orders"]),
        "funnel_click_rates": lambda: funnels.rates_from_counts(second["funnel_step_counts"]),
    }, counts)
    _stage(database, {
        "landing_test_lift": lambda: projected_lift(
            third["landing_page_conversion"],
            "landing_page",
            "conversion_rate",
            CONTROL_PAGE,
            TEST_PAGE,
            second["sessions_since_test"],
            "sessions_since_test",
        ),
    }, counts)
    return _summary(t, MID_COURSE, counts)


def final_report(t: ShopTables, database: str) -> DataFrame:
    """Write every analysis of the final report; one row per table written."""
    counts: dict[str, int] = {}
    first = _stage(database, {
        "quarterly_volume": lambda: traffic.quarterly_volume(t),
        "quarterly_volume_flagged": lambda: traffic.quarterly_volume_flagged(t),
        "quarterly_efficiency": lambda: traffic.quarterly_efficiency(t),
        "quarterly_channel_orders": lambda: traffic.quarterly_channel_orders(t),
        "quarterly_channel_conversion": lambda: traffic.quarterly_channel_conversion(t),
        "monthly_product_margin": lambda: products.monthly_product_margin(t),
        "product_page_views": lambda: products.product_page_views(t),
        "primary_product_orders": lambda: products.primary_product_orders(t),
    }, counts)

    # Later analyses start from the stored intermediates.
    _stage(database, {
        "monthly_product_clickthrough": lambda: products.product_clickthrough_from(first["product_page_views"], t),
        "cross_sell_pairs": lambda: products.cross_sell_pairs_from(first["primary_product_orders"], t),
        "cross_sell_matrix": lambda: products.cross_sell_matrix_from(first["primary_product_orders"], t),
    }, counts)
    return _summary(t, FINAL, counts)
