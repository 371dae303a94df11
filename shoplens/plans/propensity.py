"""How likely a visit is to end in an order, judged when its first page opens."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import single_value
from shoplens.operators.pages import first_pages
from shoplens.session import shared_dir
from shoplens.sources.normalize import plain_path, plain_tag
from shoplens.sources.tables import ShopTables

KEY = "website_session_id"
TRAITS = ("utm_source", "utm_campaign", "utm_content", "device_type", "referred", "repeat", "landing_page")

SCORED_DAYS = 90
# Conversion rises over the years, so visits are judged by those of the last year before them.
LEARNED_DAYS = 365


def _traits(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """What is known of each session when its first page opens, as text; ``none`` where it is missing."""
    landed = first_pages(pageviews).select(KEY, plain_path("landing_page").alias("landing_page"))
    known = {
        **{c: plain_tag(c) for c in ("utm_source", "utm_campaign", "utm_content", "device_type")},
        "referred": F.col("http_referer").isNotNull().cast("string"),
        "repeat": F.col("is_repeat_session").cast("string"),
        "landing_page": F.col("landing_page"),
    }
    return sessions.join(landed, KEY, "left").select(KEY, *[F.coalesce(x, F.lit("none")).alias(c) for c, x in known.items()])


def _buying_sessions(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col(KEY).isNotNull()).select(KEY, F.lit(True).alias("bought")).distinct()


def cut_before_end(t: ShopTables, days: int = SCORED_DAYS) -> Column:
    """The time so many days before the latest session."""
    return single_value(t.sessions.agg(F.max("created_at") - F.make_dt_interval(F.lit(days))))


def kinds_of_visits(t: ShopTables, cut: Column, days: int = LEARNED_DAYS) -> DataFrame:
    """Sessions of the given days before ``cut`` by their traits and whether they led to an order, with their number.

    One visit of either outcome without any trait is added, so that there is always something to learn from.
    """
    past = F.col("created_at") < cut
    recent = t.sessions.filter(past & (F.col("created_at") >= cut - F.make_dt_interval(F.lit(days))))
    kinds = (
        _traits(recent, t.pageviews.filter(past))
        .join(_buying_sessions(t.orders.filter(past)), KEY, "left")
        .groupBy(*TRAITS, F.col("bought").isNotNull().cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("visits"))
    )
    prior = t.spark.range(2).select(*[F.lit("none").alias(c) for c in TRAITS], F.col("id").cast("double").alias("label"), F.lit(1.0).alias("visits"))
    # In one fixed order, so that sums of doubles come out the same each time. The counts are shuffled
    # once more, as one task that coalesces them would hold the memory of all that counted.
    return kinds.unionByName(prior).repartition(1).sortWithinPartitions(*TRAITS, "label", F.desc("visits"))


def learn_propensity(t: ShopTables, cut: Column, days: int = LEARNED_DAYS) -> PipelineModel:
    """A logistic regression of whether sessions of the given days before ``cut`` led to an order.

    Rows of all three tables created from ``cut`` on are left out. Sessions that are alike are counted
    first, so the regression works on their distinct kinds, which grow with campaigns and pages and
    not with traffic.
    """
    counted = kinds_of_visits(t, cut, days).persist()
    numbers, flags = [f"{c}_number" for c in TRAITS], [f"{c}_flags" for c in TRAITS]
    steps = [
        StringIndexer(inputCols=list(TRAITS), outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(weightCol="visits", regParam=1e-4),
    ]
    try:
        return Pipeline(stages=steps).fit(counted)
    finally:
        counted.unpersist()


def score_visits(model: PipelineModel, t: ShopTables, cut: Column) -> DataFrame:
    """Sessions from ``cut`` on, with their probability to buy and whether they did."""
    scored = model.transform(_traits(t.sessions.filter(F.col("created_at") >= cut), t.pageviews))
    return (
        scored.select(KEY, vector_to_array("probability")[1].alias("probability"))
        .join(_buying_sessions(t.orders), KEY, "left")
        .select(KEY, "probability", F.coalesce("bought", F.lit(False)).alias("bought"))
    )


def purchase_propensity(t: ShopTables, days: int = SCORED_DAYS) -> DataFrame:
    """Learn from the visits before the last ``days`` days, save the model, and score the visits since."""
    cut = cut_before_end(t, days)
    path = f"{shared_dir(t.spark).rstrip('/')}/shoplens/models/purchase_propensity/{uuid.uuid4().hex}"
    learn_propensity(t, cut).write().save(path)
    return score_visits(PipelineModel.load(path), t, cut)
