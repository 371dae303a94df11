"""Funnel operators: page flags, per-session reached steps, step counts and click rates.

A funnel step is a predicate over a pageview. Reached steps are the maximum of 0/1
flags per session, so view order, reloads and repeated deliveries change nothing.
The per-session reduction is a hash aggregate with partial aggregation: a session
that holds a large share of all views is collapsed inside each map task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import flag, period_columns, rate


def session_step_flags(
    pageviews: DataFrame,
    steps: Mapping[str, Column],
    session_key: str = "website_session_id",
) -> DataFrame:
    """One row per session key: 1 for each step any of its views matched, else 0."""
    return (
        pageviews.filter(F.col(session_key).isNotNull())
        .groupBy(session_key)
        .agg(*[F.max(flag(pred)).alias(name) for name, pred in steps.items()])
    )


def fill_flags(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Zero the named flags where an outer join left them NULL."""
    return df.withColumns({n: F.coalesce(F.col(n), F.lit(0)) for n in names})


def funnel_counts(
    flags: DataFrame,
    segment: Column,
    steps: Mapping[str, str],
    session_key: str = "website_session_id",
) -> DataFrame:
    """Per segment: sessions and, per output name, sessions whose flag column is 1.

    ``flags`` holds one row per session, so counts are of distinct sessions.
    """
    return flags.groupBy(segment.alias("segment")).agg(
        F.count(session_key).alias("sessions"),
        *[F.count_if(F.col(col) == 1).alias(name) for name, col in steps.items()],
    )


def funnel_rates(
    counts: DataFrame, keys: Sequence[str], rates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Keep ``keys`` and add each rate as numerator count over denominator count."""
    return counts.select(
        *keys, *[rate(num, den).alias(name) for name, (num, den) in rates.items()]
    )


def page_clickthrough(
    seen: DataFrame,
    order_totals: DataFrame,
    grain: str,
    all_views: DataFrame | None = None,
    session_key: str = "website_session_id",
    id_col: str = "website_pageview_id",
    url_col: str = "pageview_url",
    time_col: str = "created_at",
) -> DataFrame:
    """Per URL and period of the view: sessions that viewed it, those that went on, orders.

    ``seen`` holds the views of the pages reported; ``all_views`` every view of the
    sessions (``seen`` itself when omitted). A session went on from a URL in a period
    when any of its views has a higher id than one of its views of that URL in that
    period, which is when its highest id exceeds its lowest id there. Both sides are
    per-session aggregates joined on the session, so no session's views are ever
    paired with each other and a session with a huge number of views is reduced
    inside the map tasks before any shuffle. ``order_totals`` has one row per session
    with its ``orders``.
    """
    everything = seen if all_views is None else all_views
    last_view = (
        everything.filter(F.col(session_key).isNotNull())
        .groupBy(session_key)
        .agg(F.max(id_col).alias("last_view_id"))
    )
    periods = period_columns(time_col, grain)
    per_page = (
        seen.filter(F.col(session_key).isNotNull())
        .groupBy(session_key, F.col(url_col), *periods)
        .agg(F.min(id_col).alias("first_view_id"))
    )
    period_keys = [c for c in per_page.columns if c not in (session_key, url_col, "first_view_id")]
    joined = per_page.join(last_view, session_key, "inner").join(
        order_totals.select(session_key, "orders"), session_key, "left"
    )
    return joined.groupBy(url_col, *period_keys).agg(
        F.count(session_key).alias("sessions_to_page"),
        F.count_if(F.col("last_view_id") > F.col("first_view_id")).alias("clicked_to_next_page"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
