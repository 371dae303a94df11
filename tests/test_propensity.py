"""Purchase propensity: what a score may rest on, and that a saved model scores alone."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shoplens.plans.propensity import KEY, cut_before_end, kinds_of_visits, learn_propensity, score_visits
from shoplens.sources.tables import SCHEMAS, ShopTables, shop_tables


@pytest.fixture(scope="module")
def learned(spark, odd_dir):
    t = shop_tables(spark, odd_dir)
    cut = F.lit(t.sessions.select(cut_before_end(t)).first()[0])
    return t, cut, learn_propensity(t, cut)


def scores(model, t, cut) -> dict:
    return {r[KEY]: r["probability"] for r in score_visits(model, t, cut).collect()}


def test_later_rows_change_no_score(learned):
    t, cut, model = learned
    before = scores(model, t, cut)
    assert len(before) == t.sessions.filter(F.col("created_at") >= cut).count()
    assert all(0 <= p <= 1 for p in before.values())
    first = t.pageviews.groupBy(KEY).agg(F.min("website_pageview_id").alias("website_pageview_id"))
    known = t.with_tables(
        shop_orders=t.orders.filter(F.col("created_at") < cut),
        website_pageviews=t.pageviews.filter(F.col("created_at") < cut).unionByName(
            t.pageviews.filter(F.col("created_at") >= cut).join(first.select("website_pageview_id"), "website_pageview_id", "left_semi")
        ),
    )
    assert scores(learn_propensity(known, cut), known, cut) == before


def test_saved_model_scores_alone(learned, work_dir):
    t, cut, model = learned
    model.write().save(f"{work_dir}/model")
    assert scores(PipelineModel.load(f"{work_dir}/model"), t, cut) == scores(model, t, cut)


def test_buyers_score_higher(learned):
    t, cut, model = learned
    mean = {r["bought"]: r["p"] for r in score_visits(model, t, cut).groupBy("bought").agg(F.avg("probability").alias("p")).collect()}
    assert mean[True] > mean[False]


def test_visits_are_counted_side_by_side(learned):
    t, cut, _ = learned
    kinds = kinds_of_visits(t, cut)
    assert "Coalesce 1" not in kinds._jdf.queryExecution().executedPlan().toString()
    assert kinds.rdd.getNumPartitions() == 1


def test_no_visits_at_all(spark):
    empty = ShopTables(spark, lambda name: spark.createDataFrame([], SCHEMAS[name]))
    cut = cut_before_end(empty)
    assert scores(learn_propensity(empty, cut), empty, cut) == {}
