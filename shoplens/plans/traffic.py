"""Traffic reports: volume, conversion and revenue trends by source, campaign, device
and marketing channel.

Every report that needs orders starts from the per-session fact of
:func:`shoplens.operators.traffic.session_outcomes`, so orders always fall in their
session's period, and sessions without orders stay in the denominators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import money_ratio, period_columns, rate, ts
from shoplens.operators.change_points import steady_periods
from shoplens.operators.joins import single_value
from shoplens.operators.traffic import (
    channel_long_form,
    conversion_trend,
    segment_trend,
    session_outcomes as outcomes_of,
    tag_channels,
)
from shoplens.plans.defaults import CUTOFF, marketing_channels, source_channels
from shoplens.sources.tables import ShopTables

SESSION_ATTRS = ["website_session_id", "created_at", "utm_source", "utm_campaign", "http_referer", "device_type"]


def _before(before: str):
    return F.col("created_at") < ts(before)


def session_outcomes(t: ShopTables) -> DataFrame:
    """One row per session: its attributes, number of orders (0 if none) and revenue."""
    return outcomes_of(t.sessions.select(*SESSION_ATTRS), t.orders).select(
        *SESSION_ATTRS, "orders", "revenue"
    )


def session_channels(t: ShopTables) -> DataFrame:
    """One row per session with a true/false flag per marketing channel."""
    channels = marketing_channels()
    return tag_channels(t.sessions, channels).select("website_session_id", *channels)


def monthly_source_conversion(t: ShopTables, source: str = "gsearch", before: str = CUTOFF) -> DataFrame:
    """Monthly sessions of one paid source before a date, their orders and conversion."""
    pop = t.sessions.filter((F.col("utm_source") == source) & _before(before))
    return conversion_trend(outcomes_of(pop, t.orders), "month").select(
        "yr", "mth", "sessions", "orders", "conversion_rate"
    )


def monthly_conversion(t: ShopTables, before: str = CUTOFF) -> DataFrame:
    """Monthly sessions, orders and conversion of all traffic before a date."""
    pop = t.sessions.filter(_before(before))
    return conversion_trend(outcomes_of(pop, t.orders), "month").select(
        "yr", "mth", "sessions", "orders", "conversion_rate"
    )


def monthly_campaign_split(t: ShopTables, source: str = "gsearch", before: str = CUTOFF) -> DataFrame:
    """Monthly sessions and orders of one source, split into nonbrand and brand campaigns."""
    pop = t.sessions.filter((F.col("utm_source") == source) & _before(before))
    segments = {
        "nonbrand": F.col("utm_campaign") == "nonbrand",
        "brand": F.col("utm_campaign") == "brand",
    }
    return segment_trend(outcomes_of(pop, t.orders), "month", segments)


def _device_split(t: ShopTables, source: str, campaign: str | None, before: str) -> DataFrame:
    cond = (F.col("utm_source") == source) & _before(before)
    if campaign is not None:
        cond = cond & (F.col("utm_campaign") == campaign)
    segments = {
        "desktop": F.col("device_type") == "desktop",
        "mobile": F.col("device_type") == "mobile",
    }
    return segment_trend(outcomes_of(t.sessions.filter(cond), t.orders), "month", segments)


def monthly_device_split(t: ShopTables, source: str = "gsearch", before: str = CUTOFF) -> DataFrame:
    """Monthly sessions and orders of one source by device, every campaign included."""
    return _device_split(t, source, None, before)


def monthly_nonbrand_device_split(
    t: ShopTables, source: str = "gsearch", campaign: str = "nonbrand", before: str = CUTOFF
) -> DataFrame:
    """Monthly sessions and orders of one source and campaign by device."""
    return _device_split(t, source, campaign, before)


def monthly_channel_sessions(t: ShopTables, before: str = CUTOFF) -> DataFrame:
    """Monthly sessions per paid source, organic search and direct type-in before a date."""
    pop = t.sessions.filter(_before(before))
    return segment_trend(pop, "month", source_channels(), ("sessions",))


def traffic_source_profile(t: ShopTables, before: str = CUTOFF) -> DataFrame:
    """Sessions per exact (source, campaign, referer) combination before a date."""
    return (
        t.sessions.filter(_before(before))
        .groupBy("utm_source", "utm_campaign", "http_referer")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def _trend(t: ShopTables, grain: str) -> DataFrame:
    sessions = t.sessions.select("website_session_id", "created_at")
    return conversion_trend(outcomes_of(sessions, t.orders), grain)


def quarterly_volume(t: ShopTables) -> DataFrame:
    """Sessions and their orders per calendar quarter over all time, sorted."""
    return _trend(t, "quarter").select("yr", "qtr", "sessions", "orders").orderBy("yr", "qtr")


def quarterly_efficiency(t: ShopTables) -> DataFrame:
    """Quarterly sessions, orders, conversion, revenue and revenue per order and session."""
    return (
        _trend(t, "quarter")
        .select(
            "yr", "qtr", "sessions", "orders", "conversion_rate", "revenue",
            "revenue_per_order", "revenue_per_session",
        )
        .orderBy("yr", "qtr")
    )


def monthly_efficiency(t: ShopTables) -> DataFrame:
    """The quarterly efficiency figures at month grain, sorted."""
    return (
        _trend(t, "month")
        .select(
            "yr", "mth", "sessions", "orders", "conversion_rate", "revenue",
            "revenue_per_order", "revenue_per_session",
        )
        .orderBy("yr", "mth")
    )


def quarterly_volume_flagged(t: ShopTables) -> DataFrame:
    """Quarterly volume, marking the latest quarter partial when the data ends early.

    The data's end is one global maximum, computed once as a scalar subquery.
    """
    data_end = single_value(t.sessions.agg(F.max("created_at")))
    quarter_start = F.date_trunc("quarter", data_end)
    last_day = F.date_add(F.add_months(quarter_start.cast("date"), 3), -1).cast("timestamp_ntz")
    is_partial = (
        (F.col("yr") == F.year(data_end)) & (F.col("qtr") == F.quarter(data_end)) & (data_end < last_day)
    )
    return (
        quarterly_volume(t)
        .select("yr", "qtr", "sessions", "orders", F.coalesce(is_partial, F.lit(False)).alias("is_partial"))
        .orderBy("yr", "qtr")
    )


def quarterly_channel_orders(t: ShopTables) -> DataFrame:
    """Quarterly orders of each of the five (overlapping) marketing channels, sorted."""
    sessions = t.sessions.select(*SESSION_ATTRS)
    return segment_trend(outcomes_of(sessions, t.orders), "quarter", marketing_channels(), ("orders",)).orderBy(
        "yr", "qtr"
    )


def quarterly_channel_conversion(t: ShopTables) -> DataFrame:
    """Quarterly conversion rate of each marketing channel, sorted."""
    sessions = t.sessions.select(*SESSION_ATTRS)
    return segment_trend(
        outcomes_of(sessions, t.orders), "quarter", marketing_channels(), ("conv_rate",)
    ).orderBy("yr", "qtr")


def quarterly_channel_scorecard(t: ShopTables) -> DataFrame:
    """Per quarter and marketing channel: sessions, orders, conversion and revenue."""
    sessions = t.sessions.select(*SESSION_ATTRS)
    long = channel_long_form(outcomes_of(sessions, t.orders), "quarter", marketing_channels())
    return long.select(
        "yr", "qtr", "channel", "sessions", "orders",
        rate("orders", "sessions").alias("conversion_rate"),
        "revenue",
        money_ratio("revenue", "sessions").alias("revenue_per_session"),
    )


def quarterly_device_conversion(t: ShopTables) -> DataFrame:
    """Quarterly sessions, orders and conversion per device type (NULL is its own group)."""
    out = outcomes_of(t.sessions.select("website_session_id", "created_at", "device_type"), t.orders)
    return (
        out.groupBy(*period_columns("created_at", "quarter"), "device_type")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"))
        .withColumn("conversion_rate", rate("orders", "sessions"))
    )


def monthly_repeat_conversion(t: ShopTables) -> DataFrame:
    """Monthly sessions, orders, conversion and revenue of new and of repeat visitors.

    Repeat visitors are the sessions flagged as a returning visitor's; both groups come
    from one conditional aggregate over the per-session fact.
    """
    sessions = t.sessions.select("website_session_id", "created_at", "is_repeat_session")
    segments = {
        "new": F.col("is_repeat_session") == 0,
        "repeat": F.col("is_repeat_session") == 1,
    }
    return segment_trend(
        outcomes_of(sessions, t.orders), "month", segments, ("sessions", "orders", "conv_rate", "revenue")
    ).orderBy("yr", "mth")


def conversion_change_points(t: ShopTables) -> DataFrame:
    """Per marketing channel the periods of steady conversion, and how it changed between them.

    A session counts in each of its channels. Weeks run from Monday to Sunday.
    """
    channels = marketing_channels()
    in_channel = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in channels.items()]))
    weeks = (
        outcomes_of(t.sessions, t.orders)
        .select(F.explode(in_channel).alias("channel"), F.trunc(F.to_date("created_at"), "week").alias("week"), "orders")
        .groupBy("channel", "week")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("orders") > 0).alias("buying_sessions"))
    )
    periods = steady_periods(weeks, "channel", "week", "sessions", "buying_sessions").withColumn("buying_rate", rate("buying_sessions", "sessions"))
    before = F.lag("buying_rate").over(Window.partitionBy("channel").orderBy("from_week"))
    return periods.withColumn("rate_change", F.col("buying_rate") - before)
