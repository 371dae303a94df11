"""Streaming jobs: the final result equals the batch reports, across stops and restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from oracle import assert_same_rows, duck
from shoplens import jobs
from shoplens.plans import report_sql
from shoplens.sources.tables import table_path
from shoplens.streaming import carts, dedupe
from shoplens.streaming import jobs as streams

QUARTERLY = [
    "yr", "qtr", "sessions", "orders", "conversion_rate", "revenue", "revenue_per_order", "revenue_per_session",
]

PAGE_VIEWS_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mth, pageview_url,
       COUNT(DISTINCT website_pageview_id) AS views, COUNT(DISTINCT website_session_id) AS sessions
FROM website_pageviews GROUP BY 1, 2, 3
"""


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _ranges(df, id_col, n):
    lo, hi = df.agg({id_col: "min"}).first()[0], df.agg({id_col: "max"}).first()[0]
    width = (hi - lo) // n + 1
    return [df.filter((df[id_col] >= lo + i * width) & (df[id_col] < lo + (i + 1) * width)) for i in range(n)]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_streaming_quarterly_efficiency_one_pass(spark, data_root, work_dir, tables):
    d = f"{data_root}/{tables}"
    result = streams.streaming_quarterly_efficiency(
        spark, table_path(d, "website_sessions"), table_path(d, "shop_orders"), work_dir
    )
    assert result.columns == QUARTERLY
    assert _rows(result, QUARTERLY) == _rows(jobs.quarterly_efficiency(spark, d), QUARTERLY)


def test_streaming_quarterly_efficiency_restart(spark, data_root, work_dir):
    d = f"{data_root}/odd"
    src_s, src_o = os.path.join(work_dir, "in_sessions"), os.path.join(work_dir, "in_orders")
    os.makedirs(src_s)
    os.makedirs(src_o)
    # Orders arrive in reverse id order, so many come before their sessions.
    s_steps = _ranges(spark.read.parquet(table_path(d, "website_sessions")), "website_session_id", 3)
    o_steps = _ranges(spark.read.parquet(table_path(d, "shop_orders")), "order_id", 3)[::-1]
    state = os.path.join(work_dir, "state")
    for i in range(3):
        s_steps[i].write.parquet(os.path.join(src_s, f"s{i}"))
        o_steps[i].write.parquet(os.path.join(src_o, f"o{i}"))
        # Each run stops after what has arrived; the next resumes from saved progress.
        _, merger = streams.stream_session_outcomes(
            spark, os.path.join(src_s, "*"), os.path.join(src_o, "*"), state, bucket_ids=500_000
        )
    got = _rows(streams.quarterly_from_monthly(merger.monthly()), QUARTERLY)
    assert got == _rows(jobs.quarterly_efficiency(spark, d), QUARTERLY)
    # A run with no new input changes nothing.
    _, again = streams.stream_session_outcomes(
        spark, os.path.join(src_s, "*"), os.path.join(src_o, "*"), state, bucket_ids=500_000
    )
    assert _rows(streams.quarterly_from_monthly(again.monthly()), QUARTERLY) == got


def test_larger_batches_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 50)
    monkeypatch.setattr(dedupe, "PART_ROWS", 10)
    ranged = dedupe.id_range("id", 700).alias(dedupe.BUCKET)
    arrived = spark.range(1000).select("id", ranged)
    stored = spark.range(0, 2000, 3).select("id", ranged)
    new = dedupe.not_stored(arrived.unionAll(arrived), stored, "id")
    assert new.rdd.getNumPartitions() == 2667 // 50 + 1
    assert sorted(r["id"] for r in new.collect()) == [i for i in range(1000) if i % 3]
    assert dedupe.not_stored(arrived.limit(0), stored.limit(0), "id").count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_streaming_page_views_one_pass(spark, data_root, work_dir, tables):
    d = f"{data_root}/{tables}"
    result = streams.streaming_page_views(spark, table_path(d, "website_pageviews"), work_dir)
    assert_same_rows(result, duck(d), PAGE_VIEWS_SQL)


def test_streaming_page_views_late_copies_and_restart(spark, data_root, work_dir):
    d = f"{data_root}/odd"
    src = os.path.join(work_dir, "in")
    views = spark.read.parquet(table_path(d, "website_pageviews"))
    steps = _ranges(views, "website_pageview_id", 3)
    # Made-up late redelivery: the first step's rows arrive again at the end.
    steps.append(steps[0])
    state = os.path.join(work_dir, "state")
    for i, step in enumerate(steps):
        step.write.parquet(os.path.join(src, f"p{i}"))
        _, table = streams.stream_page_views(spark, os.path.join(src, "*"), state, bucket_ids=1_000_000)
    assert_same_rows(streams.page_views_by_month(table.read()), duck(d), PAGE_VIEWS_SQL)


def test_abandoned_carts_in_any_order_and_restarted(spark, data_root, work_dir):
    d = f"{data_root}/odd"
    keys = {"shop_orders": "order_id", "website_pageviews": "website_pageview_id", "website_sessions": "website_session_id"}
    steps = {name: _ranges(spark.read.parquet(table_path(d, name)), key, 3) for name, key in keys.items()}
    # Orders come newest first, and the first pageviews once more at the end.
    steps["shop_orders"].reverse()
    steps["website_pageviews"].append(steps["website_pageviews"][0])
    src = {name: os.path.join(work_dir, name) for name in keys}
    paths = [os.path.join(src[name], "*") for name in ("website_sessions", "website_pageviews", "shop_orders")]
    for folder in src.values():
        os.makedirs(folder)
    for i in range(4):
        for name, parts in steps.items():
            if i < len(parts):
                parts[i].write.parquet(os.path.join(src[name], f"part{i}"))
        # The third run has lost its progress, but not the carts, and takes in everything again.
        state = os.path.join(work_dir, "state")
        if i == 2:
            os.rename(os.path.join(state, "checkpoint"), os.path.join(state, "lost"))
        _, carts = streams.stream_abandoned_carts(spark, *paths, state, bucket_ids=50_000)
        if i == 0:
            early = {r[0] for r in carts.read().collect()}
    final = {r[0] for r in carts.read().collect()}
    assert early - final  # later orders removed carts
    assert_same_rows(carts.read(), duck(d), report_sql("streaming_abandoned_carts"))


def test_session_facts_combine_without_sorting(spark):
    # Made-up rows: session 1 in three parts, session 2 with a view that lacks its id, session 3 with a repeated id.
    page = lambda number: carts.PRODUCT_PAGES[number]
    rows = [
        (1, 7, None, None, None), (1, None, datetime(2014, 1, 2), 0, (5, page(1))), (1, None, datetime(2014, 1, 1), 2, (4, page(0))),
        (2, None, None, None, (None, page(0))), (3, None, None, None, (9, page(0))), (3, None, None, None, (9, page(1))), (None, 8, None, None, None),
    ]
    known = carts._known(spark.createDataFrame(rows, carts.VISITS))
    found = {tuple(r) for r in known.select("website_session_id", "user_id", "cart_at", "step", "product.pageview_url").collect()}
    last = max(page(0), page(1))
    assert found == {(1, 7, datetime(2014, 1, 1), 2, page(1)), (2, None, None, None, page(0)), (3, None, None, None, last), (None, 8, None, None, None)}
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
