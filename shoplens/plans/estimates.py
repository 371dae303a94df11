"""Estimated counts for dashboards: distinct sessions and orders from HyperLogLog
sketches instead of exact distinct counts.

A sketch (Apache DataSketches HLL, built into Spark) is a bounded register array
merged map-side, so a distinct count over the full history costs one small shuffle
of sketches per group rather than a shuffle of every distinct id. With 2^14
registers the relative standard error is about 0.8%, which keeps each estimate well
inside 5% of the exact count; small groups are counted exactly and a group with no
id estimates 0. The set of rows is always exact: only the counts are estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import period_columns, ts
from shoplens.plans.defaults import CUTOFF, source_channels
from shoplens.sources.tables import ShopTables

KEY = "website_session_id"

# Base-2 logarithm of the number of registers of every sketch.
LG_REGISTERS = 14


def estimate(c: Column | str, lg_registers: int = LG_REGISTERS) -> Column:
    """Estimated number of distinct non-NULL values of c, as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_registers)).cast("double")


def approx_quarterly_volume(t: ShopTables) -> DataFrame:
    """Per quarter of the session's start: estimated distinct sessions and their orders."""
    sessions = t.sessions.select(KEY, *period_columns("created_at", "quarter"))
    per_quarter = sessions.groupBy("yr", "qtr").agg(estimate(KEY).alias("sessions_est"))
    orders = (
        t.orders.filter(F.col(KEY).isNotNull())
        .select(KEY, "order_id")
        .join(sessions, KEY, "inner")
        .groupBy("yr", "qtr")
        .agg(estimate("order_id").alias("orders_est"))
    )
    return per_quarter.join(orders, ["yr", "qtr"], "left").select(
        "yr", "qtr", "sessions_est", F.coalesce(F.col("orders_est"), F.lit(0.0)).alias("orders_est")
    )


def approx_monthly_channel_sessions(t: ShopTables, before: str = CUTOFF) -> DataFrame:
    """Per month before a date: estimated sessions of each paid source, organic and direct."""
    pop = t.sessions.filter(F.col("created_at") < ts(before))
    return pop.groupBy(*period_columns("created_at", "month")).agg(
        *[
            estimate(F.when(pred, F.col(KEY))).alias(f"{name}_sessions_est")
            for name, pred in source_channels().items()
        ]
    )


def approx_monthly_page_sessions(t: ShopTables) -> DataFrame:
    """Per month and page: estimated distinct sessions that viewed it."""
    views = t.pageviews.filter(F.col(KEY).isNotNull())
    return views.groupBy(*period_columns("created_at", "month"), "pageview_url").agg(
        estimate(KEY).alias("sessions_est")
    )
