"""Pageview operators: repeated deliveries and each session's first page.

A pageview delivered twice carries the same id and the same values, so keeping one
row per id is exact. Callers filter to the views they need first, so only those
are shuffled to collapse copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_views(pageviews: DataFrame, id_col: str = "website_pageview_id") -> DataFrame:
    """One row per pageview id; repeated deliveries of the same view collapse."""
    return pageviews.dropDuplicates([id_col])


def first_pages(
    pageviews: DataFrame,
    session_key: str = "website_session_id",
    order_col: str = "website_pageview_id",
    url_col: str = "pageview_url",
    time_col: str = "created_at",
) -> DataFrame:
    """Each session's first pageview by id: its id, URL and time.

    One aggregate per session with partial aggregation, so a session holding a large
    share of all views is reduced inside each map task instead of landing whole on
    one reducer, as a window over the session would.
    """
    return (
        pageviews.filter(F.col(session_key).isNotNull())
        .groupBy(session_key)
        .agg(
            F.min(order_col).alias("landing_pageview_id"),
            F.min_by(url_col, order_col).alias("landing_page"),
            F.min_by(time_col, order_col).alias("landed_at"),
        )
    )
