"""The per-session summary: one wide row per session that later reports can start
from instead of re-reading the clickstream.

It carries the session's attributes, its marketing-channel flags, its landing page,
the funnel steps it reached and its orders and revenue. The pageviews are reduced
to one row per session in a single aggregate (landing page and step flags
together), the orders likewise, and both meet the sessions on unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import flag
from shoplens.operators.traffic import order_totals, tag_channels
from shoplens.plans.defaults import BILLING_PAGES, CART, PRODUCTS, THANKYOU, marketing_channels
from shoplens.sources.catalog import save_table
from shoplens.sources.tables import ShopTables

KEY = "website_session_id"
ATTRS = ["created_at", "utm_source", "utm_campaign", "http_referer", "device_type"]
STEPS = ["product_made_it", "cart_made_it", "billing_made_it", "thankyou_made_it"]


def session_summary(t: ShopTables) -> DataFrame:
    """Every session with channel flags, landing page, reached steps, orders and revenue."""
    url = F.col("pageview_url")
    steps = {
        "product_made_it": url == PRODUCTS,
        "cart_made_it": url == CART,
        "billing_made_it": url.isin(*BILLING_PAGES),
        "thankyou_made_it": url == THANKYOU,
    }
    per_session_views = (
        t.pageviews.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min_by("pageview_url", "website_pageview_id").alias("landing_page"),
            *[F.max(flag(p)).alias(n) for n, p in steps.items()],
        )
    )
    channels = marketing_channels()
    sessions = tag_channels(t.sessions.select(KEY, *ATTRS), channels)
    joined = sessions.join(per_session_views, KEY, "left").join(order_totals(t.orders), KEY, "left")
    return joined.select(
        KEY,
        *ATTRS,
        *channels,
        "landing_page",
        *[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in STEPS],
        F.coalesce(F.col("orders"), F.lit(0).cast("bigint")).alias("orders"),
        "revenue",
    )


def write_session_summary(t: ShopTables, database: str, name: str = "session_summary") -> DataFrame:
    """Write the summary as a table keyed by session id and return it as stored.

    Rows are range-partitioned and sorted on the session id, so each file covers
    its own id range and a lookup or join by id reads only the files and row groups
    whose id statistics match.
    """
    return save_table(session_summary(t).repartitionByRange(KEY).sortWithinPartitions(KEY), database, name)
