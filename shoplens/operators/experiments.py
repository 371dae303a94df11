"""A/B-test operators: test boundaries, landing pages, per-arm performance and lift.

A test's start or end is a boundary id found in the data (the first view of a new
page, the last session of the old one). It stays a one-row DataFrame used as a
scalar subquery, so a report is one lazy plan, the boundary is computed once, and
nothing passes through the driver between steps. An explicit id overrides the
derived one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import money_ratio, rate


def boundary_id(rows: DataFrame, id_col: str, where: Column, side: str, name: str) -> DataFrame:
    """One row, always: the lowest (side='min') or highest ('max') id matching ``where``.

    NULL when nothing matches. Repeated rows do not change it.
    """
    pick = {"min": F.min, "max": F.max}[side]
    return rows.filter(where).agg(pick(id_col).alias(name))


def fixed_boundary(rows: DataFrame, value: int | None, name: str) -> DataFrame:
    """A one-row boundary holding an explicit id, in place of a derived one."""
    spark = rows.sparkSession
    return spark.range(1).select(F.lit(value).cast("bigint").alias(name))


def variant_performance(
    exposures: DataFrame,
    variant_col: str,
    session_key: str = "website_session_id",
    order_id: str = "order_id",
    amount: str | None = None,
) -> DataFrame:
    """Per test arm: distinct sessions, distinct orders, conversion and revenue per session.

    ``exposures`` holds one row per exposed session and order (NULL order when none).
    Revenue is summed over the rows given, so pass unique (session, arm, order) rows to
    count each order once per arm.
    """
    aggs = [
        F.count_distinct(session_key).alias("sessions"),
        F.count_distinct(order_id).alias("orders"),
    ]
    if amount is not None:
        aggs.append(F.sum(amount).alias("revenue"))
    out = exposures.groupBy(variant_col).agg(*aggs).withColumn(
        "conversion_rate", rate("orders", "sessions")
    )
    if amount is not None:
        out = out.withColumn("revenue_per_session", money_ratio("revenue", "sessions"))
    return out


def projected_lift(
    variants: DataFrame,
    variant_col: str,
    metric: str,
    control: str,
    treatment: str,
    volume: DataFrame,
    volume_col: str,
) -> DataFrame:
    """One row: control and treatment metric, their difference, volume and the gain.

    lift = treatment - control and projected_gain = lift * volume, both exact decimals;
    a missing arm or volume gives NULL.
    """
    arms = variants.agg(
        F.max(F.when(F.col(variant_col) == control, F.col(metric))).alias("control"),
        F.max(F.when(F.col(variant_col) == treatment, F.col(metric))).alias("treatment"),
    )
    vol = volume.select(F.col(volume_col).cast("bigint")).scalar()
    lift = F.col("treatment") - F.col("control")
    return arms.select(
        "control",
        "treatment",
        lift.alias("lift"),
        vol.alias("volume"),
        (lift * vol.cast("decimal(20,0)")).alias("projected_gain"),
    )
