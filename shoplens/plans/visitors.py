"""Visitor reports: where people go on the site, which channel won them, and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import MONEY_T, money_ratio, period_columns, rate
from shoplens.operators.joins import keep_keys
from shoplens.operators.sequences import first_that_holds, long_groups, with_next, with_visits_before
from shoplens.plans.defaults import marketing_channels
from shoplens.sources.tables import ShopTables

# Views of a session from which on it is cut into pieces. Only a crawler's session has so many.
LONG_SESSION = 10_000
# Pageview ids in one piece.
PIECE_IDS = 1 << 20


def page_transitions(t: ShopTables, piece_ids: int = PIECE_IDS, long_session: int = LONG_SESSION) -> DataFrame:
    """From every page to the next one viewed in the same session, or to none: views, sessions, share.

    A session's views are shuffled once, and its pairs of pages counted where they are. Only long
    sessions are spread over several tasks.
    """
    key = "website_session_id"
    views = t.pageviews.filter(F.col(key).isNotNull())
    long = F.broadcast(long_groups(views, key, long_session))
    columns = (key, "website_pageview_id", "pageview_url")
    pair = (key, F.col("pageview_url").alias("from_page"), F.col("next").alias("to_page"))
    # A whole session's rows lie together. Marking one row of each pair takes less memory than a table of counts.
    first = F.row_number().over(Window.partitionBy(key, "from_page", "to_page").orderBy(key)) == 1
    whole = with_next(views.join(long, key, "left_anti"), *columns).select(*pair)
    cut = with_next(views.join(long, key, "left_semi"), *columns, piece_ids).groupBy(*pair)
    pairs = (
        whole.select("from_page", "to_page", F.lit(1).cast("long").alias("views"), first.cast("long").alias("sessions"))
        .unionByName(cut.agg(F.count(F.lit(1)).alias("views"), F.lit(1).cast("long").alias("sessions")).drop(key))
        .groupBy("from_page", "to_page")
        .agg(F.sum("views").alias("views"), F.sum("sessions").alias("sessions"))
        .checkpoint()  # read twice below
    )
    # Many pages can follow one page, so its total is joined rather than taken over a window.
    totals = pairs.groupBy("from_page").agg(F.sum("views").alias("all_views"))
    return pairs.join(totals, "from_page").select("from_page", "to_page", "views", "sessions", rate("views", "all_views").alias("share"))


def quarterly_channel_attribution(t: ShopTables) -> DataFrame:
    """Quarterly orders and revenue by the channel of the buyer's first visit and of the last before the order.

    A visit in several channels counts for the first of them. Orders without an earlier visit
    are credited to ``none``.
    """
    orders = t.orders.select("user_id", F.col("created_at").alias("ordered_at"), "price_usd")
    visits = keep_keys(t.sessions, t.orders, "user_id").select(
        "user_id",
        F.struct("created_at", "website_session_id", first_that_holds(marketing_channels(), "other").alias("channel")).alias("fact"),
    )
    touched = with_visits_before(orders, visits, "user_id", "ordered_at")
    credit = [
        F.struct(
            F.coalesce(F.col(touch)["channel"], F.lit("none")).alias("channel"),
            *[F.lit(int(touch == kind)).alias(f"{kind}_orders") for kind in ("earliest", "latest")],
            *[F.when(F.lit(touch == kind), F.col("price_usd")).otherwise(0).alias(f"{kind}_revenue") for kind in ("earliest", "latest")],
        )
        for touch in ("earliest", "latest")
    ]
    total = lambda kind, name: [F.sum(f"{kind}_orders").alias(f"{name}_orders"), F.sum(f"{kind}_revenue").cast(MONEY_T).alias(f"{name}_revenue")]
    return (
        touched.select(*period_columns("ordered_at", "quarter"), F.inline(F.array(*credit)))
        .groupBy("yr", "qtr", "channel")
        .agg(*total("earliest", "first_touch"), *total("latest", "last_touch"))
    )


def visitor_cohorts(t: ShopTables) -> DataFrame:
    """Visitors by the month of their first visit: who returns, orders and spends in each later month.

    Every visitor is first reduced to one row per month, so one with very many visits costs no more.
    """
    month = (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")
    visits = t.sessions.select("user_id", month, F.lit(1).alias("visits"), F.lit(0).alias("orders"), F.lit(0).cast(MONEY_T).alias("revenue"))
    orders = t.orders.select("user_id", month, F.lit(0).alias("visits"), F.lit(1).alias("orders"), F.col("price_usd").cast(MONEY_T).alias("revenue"))
    by_month = visits.unionByName(orders).groupBy("user_id", "month").agg(
        F.max("visits").alias("active"), F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_T).alias("revenue")
    )
    # A NULL cohort belongs to buyers who never visited.
    cohort = F.min(F.when(F.col("active") == 1, F.col("month"))).over(Window.partitionBy("user_id"))
    totals = (
        by_month.withColumn("cohort", cohort)
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.sum("active").alias("active_visitors"), F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_T).alias("revenue"))
    )
    to_date = Window.partitionBy("cohort").orderBy("months_since")
    size = F.first("active_visitors").over(to_date)
    return totals.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_yr"),
        (F.col("cohort") % 12 + 1).alias("cohort_mth"),
        "months_since",
        size.alias("cohort_visitors"),
        "active_visitors",
        "orders",
        "revenue",
        money_ratio(F.sum("revenue").over(to_date), size).alias("revenue_per_visitor"),
    )
