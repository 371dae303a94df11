"""Estimated counts keep the exact set of rows and stay within 5% of the exact counts."""

from __future__ import annotations

import pytest

from oracle import duck
from shoplens import jobs

BOUND = 0.05


def _within(est: float, exact: int) -> bool:
    if exact == 0:
        return est == 0
    return abs(est - exact) <= BOUND * exact


def _by_key(rows, n_keys):
    return {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in rows}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarterly_volume_estimate(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    est = _by_key(jobs.approx_quarterly_volume(spark, d).collect(), 2)
    exact = _by_key(jobs.quarterly_volume(spark, d).collect(), 2)
    assert est.keys() == exact.keys()
    for k, (s, o) in exact.items():
        assert _within(est[k][0], s) and _within(est[k][1], o), (k, est[k], (s, o))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_channel_sessions_estimate(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    est_df = jobs.approx_monthly_channel_sessions(spark, d)
    assert est_df.columns == [
        "yr", "mth", "gsearch_paid_sessions_est", "bsearch_paid_sessions_est",
        "organic_search_sessions_est", "direct_type_in_sessions_est",
    ]
    est = _by_key(est_df.collect(), 2)
    exact = _by_key(jobs.monthly_channel_sessions(spark, d).collect(), 2)
    assert est.keys() == exact.keys()
    for k, counts in exact.items():
        assert all(_within(e, x) for e, x in zip(est[k], counts)), (k, est[k], counts)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_page_sessions_estimate(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    est = _by_key(jobs.approx_monthly_page_sessions(spark, d).collect(), 3)
    sql = """
        SELECT CAST(year(created_at) AS INTEGER), CAST(month(created_at) AS INTEGER), pageview_url,
               COUNT(DISTINCT website_session_id)
        FROM website_pageviews WHERE website_session_id IS NOT NULL GROUP BY 1, 2, 3
    """
    exact = _by_key(duck(d).sql(sql).fetchall(), 3)
    assert est.keys() == exact.keys()
    for k, (x,) in exact.items():
        assert _within(est[k][0], x), (k, est[k], x)


def test_estimate_of_no_ids_is_zero_and_small_sets_exact(spark):
    from pyspark.sql import functions as F

    from shoplens.plans.estimates import estimate

    df = spark.range(0, 5000).withColumn("g", (F.col("id") % 3).cast("int"))
    rows = df.groupBy("g").agg(
        estimate(F.when(F.col("id") < 0, F.col("id"))).alias("none"),
        estimate(F.when(F.col("id") < 300, F.col("id"))).alias("small"),
    ).collect()
    assert all(r.none == 0.0 for r in rows)
    assert sorted(r.small for r in rows) == [100.0, 100.0, 100.0]
