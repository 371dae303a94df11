"""Traffic operators: per-session outcomes, conversion trends and segment breakdowns.

The shared fact is one row per session with its order count and revenue. Orders are
reduced per session first (partial aggregation), then joined to the sessions, so the
join sees unique keys on both sides and every later trend is a single aggregate with
one small shuffle. Segment columns are conditional aggregates over that fact, not
``count(DISTINCT CASE ...)``, which would expand every row once per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import MONEY_T, money_ratio, period_columns, rate

SESSION_KEY = "website_session_id"


def order_totals(
    orders: DataFrame,
    key: str = SESSION_KEY,
    order_id: str = "order_id",
    amount: str = "price_usd",
) -> DataFrame:
    """One row per session key with its number of orders and their revenue.

    Order ids are unique in their table, so counting rows counts distinct orders.
    Orders without a session are dropped here, before any shuffle.
    """
    return (
        orders.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(order_id).alias("orders"),
            F.sum(amount).cast(MONEY_T).alias("revenue"),
        )
    )


def session_outcomes(
    sessions: DataFrame,
    orders: DataFrame,
    key: str = SESSION_KEY,
    order_id: str = "order_id",
    amount: str = "price_usd",
) -> DataFrame:
    """Every session with ``orders`` (0 when none) and ``revenue`` (NULL when none)."""
    totals = order_totals(orders, key, order_id, amount)
    return sessions.join(totals, key, "left").withColumn(
        "orders", F.coalesce(F.col("orders"), F.lit(0).cast("bigint"))
    )


def conversion_trend(outcomes: DataFrame, grain: str, time_col: str = "created_at") -> DataFrame:
    """Sessions, orders, conversion, revenue and revenue per order and per session by period.

    ``outcomes`` holds one row per session, as made by :func:`session_outcomes`.
    """
    periods = period_columns(time_col, grain)
    return (
        outcomes.groupBy(*periods)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(MONEY_T).alias("revenue"),
        )
        .withColumns(
            {
                "conversion_rate": rate("orders", "sessions"),
                "revenue_per_order": money_ratio("revenue", "orders"),
                "revenue_per_session": money_ratio("revenue", "sessions"),
            }
        )
    )


def segment_trend(
    outcomes: DataFrame,
    grain: str,
    segments: Mapping[str, Column],
    measures: Sequence[str] = ("sessions", "orders"),
    time_col: str = "created_at",
) -> DataFrame:
    """Per period, one column per segment and measure, named ``<segment>_<measure>``.

    Measures are ``sessions``, ``orders``, ``conv_rate`` and ``revenue``. Segments are
    predicates over the session row; they may overlap. An empty segment has 0 sessions
    and orders, a NULL rate and NULL revenue.
    """
    aggs: list[Column] = []
    needs_orders = "orders" in measures or "conv_rate" in measures
    for name, pred in segments.items():
        aggs.append(F.count_if(pred).alias(f"{name}__sessions"))
        if needs_orders:
            aggs.append(F.sum(F.when(pred, F.col("orders")).otherwise(0)).alias(f"{name}__orders"))
        if "revenue" in measures:
            aggs.append(F.sum(F.when(pred, F.col("revenue"))).cast(MONEY_T).alias(f"{name}__revenue"))
    grouped = outcomes.groupBy(*period_columns(time_col, grain)).agg(*aggs)
    keys = [c for c in grouped.columns if "__" not in c]
    out: list[Column] = [F.col(k) for k in keys]
    for name in segments:
        for m in measures:
            if m == "conv_rate":
                col = rate(f"{name}__orders", f"{name}__sessions")
            else:
                col = F.col(f"{name}__{m}")
            out.append(col.alias(f"{name}_{m}"))
    return grouped.select(*out)


def tag_channels(sessions: DataFrame, channels: Mapping[str, Column]) -> DataFrame:
    """Add one boolean column per channel; NULL predicates become false."""
    return sessions.withColumns(
        {name: F.coalesce(pred, F.lit(False)) for name, pred in channels.items()}
    )


def channel_long_form(
    outcomes: DataFrame,
    grain: str,
    channels: Mapping[str, Column],
    time_col: str = "created_at",
) -> DataFrame:
    """Per period and channel: sessions, orders and revenue, one row per channel.

    Computed as one wide conditional aggregate and then unpivoted, so the session
    fact is scanned and shuffled once whatever the number of channels.
    """
    wide = segment_trend(outcomes, grain, channels, ("sessions", "orders", "revenue"), time_col)
    keys = [c for c in wide.columns if not any(c.startswith(f"{n}_") for n in channels)]
    structs = [
        F.struct(
            F.lit(name).alias("channel"),
            F.col(f"{name}_sessions").alias("sessions"),
            F.col(f"{name}_orders").alias("orders"),
            F.col(f"{name}_revenue").alias("revenue"),
        )
        for name in channels
    ]
    return wide.select(*keys, F.explode(F.array(*structs)).alias("c")).select(*keys, "c.*")
