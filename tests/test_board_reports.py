"""The board reports write each analysis as its own table, equal to that analysis run alone."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck
from shoplens import jobs
from shoplens.plans import board, report_sql, reports_with_sql
from shoplens.sources.tables import shop_tables

MID = board.MID_COURSE
MID_LISTED = [
    "monthly_source_conversion", "monthly_campaign_split", "monthly_device_split",
    "monthly_channel_sessions", "monthly_conversion", "first_test_pageview", "test_first_pageviews",
    "test_landing_pages", "test_session_orders", "landing_page_conversion", "last_control_session",
    "sessions_since_test", "landing_test_lift", "pageview_step_flags", "session_step_flags",
    "funnel_step_counts", "funnel_click_rates", "billing_exposures", "billing_revenue_per_session",
    "billing_views_past_month", "billing_test_lift",
]
FINAL = board.FINAL
FINAL_LISTED = [
    "quarterly_volume", "quarterly_volume_flagged", "quarterly_efficiency", "quarterly_channel_orders",
    "quarterly_channel_conversion", "monthly_product_margin", "product_page_views",
    "monthly_product_clickthrough", "primary_product_orders", "cross_sell_pairs", "cross_sell_matrix",
]


def test_report_lists():
    assert MID == MID_LISTED and FINAL == FINAL_LISTED


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_mid_course_report(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    summary = {r.report: r.rows for r in board.mid_course_report(shop_tables(spark, d), "board_test").collect()}
    assert list(summary) == MID
    con = duck(d)
    with_sql = set(reports_with_sql())
    for name in MID:
        stored = spark.table(f"board_test.{name}")
        assert stored.count() == summary[name]
        if name in with_sql:
            assert_same_rows(stored, con, report_sql(name))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_final_report_and_rerun(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    board.final_report(shop_tables(spark, d), "board_test")
    summary = {r.report: r.rows for r in board.final_report(shop_tables(spark, d), "board_test").collect()}
    assert list(summary) == FINAL
    con = duck(d)
    for name in FINAL:
        stored = spark.table(f"board_test.{name}")
        # A second run replaces each table rather than appending to it.
        assert stored.count() == summary[name]
        if name in reports_with_sql():
            assert_same_rows(stored, con, report_sql(name), ordered=name in board.SORTED)


def test_final_report_leaves_views_alone(spark, data_root):
    spark.range(3).createOrReplaceTempView("primary_products")
    board.final_report(shop_tables(spark, f"{data_root}/sf0.001"), "board_test")
    assert spark.table("primary_products").count() == 3
    spark.catalog.dropTempView("primary_products")


def test_explicit_boundaries_override(spark, data_root):
    d = f"{data_root}/sf0.01"
    jobs.mid_course_report(spark, d, "derived_test")
    table = lambda database, name: sorted(spark.table(f"{database}.{name}").collect())
    first, last = (table("derived_test", name)[0][0] for name in ("first_test_pageview", "last_control_session"))
    jobs.mid_course_report(spark, d, "given_test", first_pageview_id=first, last_session_id=last)
    for name in ("landing_page_conversion", "sessions_since_test", "landing_test_lift"):
        assert table("derived_test", name) == table("given_test", name)
    assert jobs.landing_test_lift(spark, d, first_pageview_id=first, last_session_id=last).collect() == table("given_test", "landing_test_lift")
    # A later start leaves fewer test sessions.
    assert jobs.test_first_pageviews(spark, d, first_pageview_id=first + 10_000).count() < len(table("derived_test", "test_first_pageviews"))
