"""A/B-test reports: the landing-page test (/home against /lander-1) and the billing
test (/billing against /billing-2), each with its projected value.

The landing test's start (the first view of the new lander) and end (the last
test-traffic session that still saw the old homepage) are found in the data
within the same plan; an explicit id overrides either. The billing reports come
in two forms: the original analysis's window and revenue rule, and a corrected
form over the test's real window counting each order once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import MONEY_T, flag, money_ratio, period_columns, rate, ts
from shoplens.operators.bootstrap import mean_difference
from shoplens.operators.experiments import (
    boundary_id,
    fixed_boundary,
    projected_lift,
    variant_performance,
)
from shoplens.operators.joins import keep_keys, single_value
from shoplens.operators.pages import distinct_views
from shoplens.operators.traffic import order_totals
from shoplens.plans.defaults import (
    BILLING_MONTH_END,
    BILLING_MONTH_START,
    BILLING_PAGES,
    BILLING_TEST_END,
    BILLING_TEST_START,
    CONTROL_PAGE,
    CUTOFF,
    LANDING_TEST_END,
    NEW_BILLING,
    OLD_BILLING,
    TEST_PAGE,
    is_test_traffic,
)
from shoplens.sources.tables import ShopTables

KEY = "website_session_id"
PV_ID = "website_pageview_id"


# ---------------------------------------------------------------- landing test


def first_test_pageview(t: ShopTables, page: str = TEST_PAGE) -> DataFrame:
    """One row: the lowest pageview id of the test lander, NULL when it was never seen."""
    return boundary_id(t.pageviews, PV_ID, F.col("pageview_url") == page, "min", "first_test_pv")


def _start(t: ShopTables, first_pageview_id: int | None) -> DataFrame:
    if first_pageview_id is not None:
        return fixed_boundary(t.pageviews, first_pageview_id, "first_test_pv")
    return first_test_pageview(t)


TESTED_PAGES = (CONTROL_PAGE, TEST_PAGE)


def _test_sessions(t: ShopTables, before: str) -> DataFrame:
    return t.sessions.filter(is_test_traffic() & (F.col("created_at") < ts(before))).select(KEY)


def _first_views_since(t: ShopTables, first_pageview_id: int | None, before: str) -> DataFrame:
    """Per test session: lowest pageview id at or after the test start, and which tested page it is.

    ``tested_page`` is the page's place in TESTED_PAGES, NULL for any other. A number can be
    aggregated by hash, where a URL would have every session's views sorted.
    """
    tested = F.coalesce(*[F.when(F.col("pageview_url") == page, place) for place, page in enumerate(TESTED_PAGES)])
    since = t.pageviews.filter(F.col(KEY).isNotNull() & (F.col(PV_ID) >= single_value(_start(t, first_pageview_id))))
    # Each session's views shrink to one row where they are read; only those rows are joined.
    first = since.groupBy(KEY).agg(
        F.min(PV_ID).alias("min_pageview_id"),
        F.min_by(tested, PV_ID).alias("tested_page"),
    )
    return keep_keys(first, _test_sessions(t, before), KEY)


def test_first_pageviews(
    t: ShopTables, first_pageview_id: int | None = None, before: str = LANDING_TEST_END
) -> DataFrame:
    """Per test-traffic session before a date: its lowest pageview id since the test start."""
    return _first_views_since(t, first_pageview_id, before).select(KEY, "min_pageview_id")


def test_landing_pages(
    t: ShopTables, first_pageview_id: int | None = None, before: str = LANDING_TEST_END
) -> DataFrame:
    """Landing page of each test session, kept when it is one of the two tested pages.

    The id threshold applies before the first page is picked and the page filter after.
    """
    return (
        _first_views_since(t, first_pageview_id, before)
        .filter(F.col("tested_page").isNotNull())
        .select(KEY, F.element_at(F.array(*map(F.lit, TESTED_PAGES)), F.col("tested_page") + 1).alias("landing_page"))
    )


def test_session_orders(
    t: ShopTables, first_pageview_id: int | None = None, before: str = LANDING_TEST_END
) -> DataFrame:
    """Each landing-test session with each of its orders, or one row without an order."""
    landed = test_landing_pages(t, first_pageview_id, before)
    orders = t.orders.filter(F.col(KEY).isNotNull()).select(KEY, "order_id")
    return landed.join(orders, KEY, "left").select(KEY, "landing_page", "order_id")


def landing_page_conversion(
    t: ShopTables, first_pageview_id: int | None = None, before: str = LANDING_TEST_END
) -> DataFrame:
    """Sessions, orders and conversion rate per tested landing page."""
    return conversion_from_orders(test_session_orders(t, first_pageview_id, before))


def conversion_from_orders(session_orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion per landing page from (session, page, order) rows."""
    perf = variant_performance(session_orders, "landing_page")
    return perf.select("landing_page", "sessions", "orders", "conversion_rate")


def last_control_session(t: ShopTables, page: str = CONTROL_PAGE, before: str = CUTOFF) -> DataFrame:
    """One row: the highest test-traffic session id before a date that viewed the control page."""
    sessions = _test_sessions(t, before)
    viewers = t.pageviews.filter((F.col("pageview_url") == page) & F.col(KEY).isNotNull()).select(KEY)
    saw = sessions.join(viewers, KEY, "left_semi")
    return saw.agg(F.max(KEY).alias("most_recent_gsearch_nonbrand_home_pageview"))


def _end(t: ShopTables, last_session_id: int | None) -> DataFrame:
    name = "most_recent_gsearch_nonbrand_home_pageview"
    if last_session_id is not None:
        return fixed_boundary(t.sessions, last_session_id, name)
    return last_control_session(t)


def sessions_since_test(t: ShopTables, last_session_id: int | None = None, before: str = CUTOFF) -> DataFrame:
    """One row: test-traffic sessions after the last control session and before a date."""
    later = _test_sessions(t, before).filter(F.col(KEY) > single_value(_end(t, last_session_id)))
    return later.agg(F.count_distinct(KEY).alias("sessions_since_test"))


def landing_test_lift(
    t: ShopTables,
    first_pageview_id: int | None = None,
    last_session_id: int | None = None,
) -> DataFrame:
    """One row: conversion of the lander minus the homepage, times the sessions since."""
    return projected_lift(
        landing_page_conversion(t, first_pageview_id),
        "landing_page",
        "conversion_rate",
        CONTROL_PAGE,
        TEST_PAGE,
        sessions_since_test(t, last_session_id),
        "sessions_since_test",
    )


# ---------------------------------------------------------------- billing test


def _billing_views(t: ShopTables) -> DataFrame:
    return t.pageviews.filter(F.col("pageview_url").isin(*BILLING_PAGES))


def billing_exposures(
    t: ShopTables, start: str = BILLING_TEST_START, end: str = BILLING_TEST_END
) -> DataFrame:
    """Each billing-page view in the original analysis's window, with its session's orders.

    The original window bounds both ends with ``>``, so it selects the views after
    the later date; that is kept here, and :func:`billing_revenue_corrected` uses the
    test's real window.
    """
    views = distinct_views(
        _billing_views(t).filter((F.col("created_at") > ts(start)) & (F.col("created_at") > ts(end)))
    ).select(KEY, PV_ID, F.col("pageview_url").alias("billing_version_seen"))
    orders = t.orders.filter(F.col(KEY).isNotNull()).select(KEY, "order_id", "price_usd")
    return views.join(orders, KEY, "left").select(KEY, "billing_version_seen", "order_id", "price_usd")


def billing_revenue_per_session(
    t: ShopTables, start: str = BILLING_TEST_START, end: str = BILLING_TEST_END
) -> DataFrame:
    """Revenue per billing-page session per version, as the original analysis computes it.

    Revenue is summed per billing pageview, so a reloaded billing page counts its
    session's orders again; sessions are distinct.
    """
    return billing_revenue_from_exposures(billing_exposures(t, start, end))


def billing_revenue_from_exposures(rows: DataFrame) -> DataFrame:
    """Revenue per session per billing version from billing-exposure rows, summed per row."""
    return (
        rows.groupBy("billing_version_seen")
        .agg(F.count_distinct(KEY).alias("sessions"), F.sum("price_usd").cast(MONEY_T).alias("revenue"))
        .select(
            "billing_version_seen",
            "sessions",
            money_ratio("revenue", "sessions").alias("revenue_per_billing_page_seen"),
        )
    )


def billing_views_past_month(
    t: ShopTables, start: str = BILLING_MONTH_START, end: str = BILLING_MONTH_END
) -> DataFrame:
    """One row: distinct billing-page views between two dates, both ends inclusive."""
    views = _billing_views(t).filter(
        F.col(KEY).isNotNull() & F.col("created_at").between(ts(start), ts(end))
    )
    return views.agg(F.count_distinct(PV_ID).alias("billing_sessions_past_month"))


def _version_sessions(views: DataFrame, *extra: str) -> DataFrame:
    """Distinct (session, version, extra keys) of billing views with a session."""
    return (
        views.filter(F.col(KEY).isNotNull())
        .select(KEY, F.col("pageview_url").alias("billing_version_seen"), *extra)
        .distinct()
    )


def _views_between(t: ShopTables, start: str, end: str) -> DataFrame:
    """Billing-page views strictly between two dates."""
    return _billing_views(t).filter((F.col("created_at") > ts(start)) & (F.col("created_at") < ts(end)))


def billing_test_significance(
    t: ShopTables, start: str = BILLING_TEST_START, end: str = BILLING_TEST_END
) -> DataFrame:
    """Share of sessions that buy per billing version during the test, and how sure the difference is.

    ``z_score`` is that of two proportions, positive where the new page sells better. It is
    NULL if only one version was seen, or if all sessions or none bought.
    """
    joined = _version_sessions(_views_between(t, start, end)).join(order_totals(t.orders).select(KEY, "orders"), KEY, "left")
    versions = joined.groupBy("billing_version_seen").agg(
        F.count(KEY).alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.count_if(F.col("orders") > 0).alias("buying_sessions"),
    )
    # One row per version, so at most two.
    both = Window.partitionBy()

    def of(version: str, c: str) -> Column:
        return F.max(F.when(F.col("billing_version_seen") == version, F.col(c))).over(both)

    old, new = of(OLD_BILLING, "sessions"), of(NEW_BILLING, "sessions")
    old_buying, new_buying = of(OLD_BILLING, "buying_sessions"), of(NEW_BILLING, "buying_sessions")
    buying = (old_buying + new_buying) / (old + new)
    deviation = F.sqrt(buying * (1 - buying) * (1 / old + 1 / new))
    return versions.select(
        "billing_version_seen",
        "sessions",
        "orders",
        "buying_sessions",
        rate("buying_sessions", "sessions").alias("buying_rate"),
        F.try_divide(new_buying / new - old_buying / old, deviation).alias("z_score"),
    )


def billing_revenue_corrected(
    t: ShopTables, start: str = BILLING_TEST_START, end: str = BILLING_TEST_END
) -> DataFrame:
    """Revenue per billing-page session per version during the test, each order once.

    Orders are reduced to one row per session before the join, so a session's
    revenue is added once per version it saw, however often it viewed the page.
    """
    pairs = _version_sessions(_views_between(t, start, end))
    joined = pairs.join(order_totals(t.orders).select(KEY, "revenue"), KEY, "left")
    return (
        joined.groupBy("billing_version_seen")
        .agg(F.count(KEY).alias("sessions"), F.sum("revenue").cast(MONEY_T).alias("revenue"))
        .select(
            "billing_version_seen",
            "sessions",
            money_ratio("revenue", "sessions").alias("revenue_per_billing_page_seen"),
        )
    )


def billing_test_lift(t: ShopTables) -> DataFrame:
    """One row: revenue per session of the new billing page minus the old, times last
    month's billing views."""
    return projected_lift(
        billing_revenue_corrected(t),
        "billing_version_seen",
        "revenue_per_billing_page_seen",
        OLD_BILLING,
        NEW_BILLING,
        billing_views_past_month(t),
        "billing_sessions_past_month",
    )


def billing_version_monthly(t: ShopTables) -> DataFrame:
    """Monthly sessions, orders and revenue per session by billing version seen."""
    views = _billing_views(t).select(KEY, "pageview_url", *period_columns("created_at", "month"))
    pairs = _version_sessions(views, "yr", "mth")
    joined = pairs.join(order_totals(t.orders), KEY, "left")
    return (
        joined.groupBy("yr", "mth", "billing_version_seen")
        .agg(
            F.count(KEY).alias("sessions"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.sum("revenue").cast(MONEY_T).alias("revenue"),
        )
        .withColumn("revenue_per_billing_page_seen", money_ratio("revenue", "sessions"))
    )


def billing_lift_interval(t: ShopTables, start: str = BILLING_TEST_START, end: str = BILLING_TEST_END) -> DataFrame:
    """One row: how much more a session earns on the new billing page, with a 95% interval."""
    seen = (
        _views_between(t, start, end)
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*[F.max(flag(F.col("pageview_url") == page)).alias(side) for side, page in (("old", OLD_BILLING), ("new", NEW_BILLING))])
    )
    cents = F.coalesce(F.col("revenue") * 100, F.lit(0)).cast("long")
    return mean_difference(seen.join(order_totals(t.orders), KEY, "left").withColumn("cents", cents), "old", "new", "cents")
