"""Funnel reports: the landing-test funnel, every session's funnel flags, landing
pages and their monthly funnels, and page click-through.

The landing-test funnel reports come in two forms. The plain form reproduces the
original analysis, in which the shipping, billing and thank-you steps were all
read from the cart flag; the ``_corrected`` form reads each step from its own page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import flag, period_columns, rate, ts
from shoplens.operators.funnels import (
    fill_flags,
    funnel_counts,
    funnel_rates,
    page_clickthrough,
    session_step_flags,
)
from shoplens.operators.joins import keep_keys
from shoplens.operators.pages import distinct_views, first_pages
from shoplens.operators.paths import steps_in_order
from shoplens.operators.traffic import order_totals
from shoplens.plans.defaults import (
    BILLING_PAGES,
    CART,
    FUNNEL_END,
    FUNNEL_START,
    HOME,
    LANDER,
    MRFUZZY,
    OLD_BILLING,
    PRODUCT_PAGES,
    PRODUCTS,
    SHIPPING,
    THANKYOU,
    is_test_traffic,
)
from shoplens.sources.tables import ShopTables

KEY = "website_session_id"


def _url() -> Column:
    return F.col("pageview_url")


# Per-pageview flag columns of the landing-test funnel and the page each one marks.
PAGE_FLAGS = {
    "homepage": HOME,
    "custom_lander": LANDER,
    "products_page": PRODUCTS,
    "mrfuzzy_page": MRFUZZY,
    "cart_page": CART,
    "shipping_page": SHIPPING,
    "billing_page": OLD_BILLING,
    "thankyou_page": THANKYOU,
}

# Per-session reached-step flags and the pageview flag each is read from, as the
# original analysis wrote them: the last three steps repeat the cart flag.
AS_WRITTEN_STEPS = {
    "saw_homepage": "homepage",
    "saw_custom_lander": "custom_lander",
    "product_made_it": "products_page",
    "mrfuzzy_made_it": "mrfuzzy_page",
    "cart_made_it": "cart_page",
    "shipping_made_it": "cart_page",
    "billing_made_it": "cart_page",
    "thankyou_made_it": "cart_page",
}

# The same steps, each read from its own page.
CORRECTED_STEPS = {
    "saw_homepage": "homepage",
    "saw_custom_lander": "custom_lander",
    "product_made_it": "products_page",
    "mrfuzzy_made_it": "mrfuzzy_page",
    "cart_made_it": "cart_page",
    "shipping_made_it": "shipping_page",
    "billing_made_it": "billing_page",
    "thankyou_made_it": "thankyou_page",
}

# Step count columns and the session flag each counts.
STEP_COUNTS = {
    "to_products": "product_made_it",
    "to_mrfuzzy": "mrfuzzy_made_it",
    "to_cart": "cart_made_it",
    "to_shipping": "shipping_made_it",
    "to_billing": "billing_made_it",
    "to_thankyou": "thankyou_made_it",
}

# Click rates: each step's count over the previous step's.
CLICK_RATES = {
    "lander_click_rate": ("to_products", "sessions"),
    "product_click_rate": ("to_mrfuzzy", "to_products"),
    "mrfuzzy_click_rate": ("to_cart", "to_mrfuzzy"),
    "cart_click_rate": ("to_shipping", "to_cart"),
    "shipping_click_rate": ("to_billing", "to_shipping"),
    "billing_click_rate": ("to_thankyou", "to_billing"),
}

# Label of a session that saw neither the homepage nor the lander, as the original
# analysis writes it.
NO_SEGMENT = "uh oh ... check logic"


def _funnel_sessions(t: ShopTables, start: str, end: str) -> DataFrame:
    """Test-traffic sessions started strictly between two dates."""
    return t.sessions.filter(
        is_test_traffic() & (F.col("created_at") > ts(start)) & (F.col("created_at") < ts(end))
    ).select(KEY)


def pageview_step_flags(t: ShopTables, start: str = FUNNEL_START, end: str = FUNNEL_END) -> DataFrame:
    """Each distinct pageview of the funnel's sessions with its eight page flags, sorted.

    The sessions are a narrow slice of all traffic, so their keys filter the
    pageviews (broadcast when small enough) before repeated deliveries collapse.
    A session without pageviews keeps one row with all flags 0.
    """
    sessions = _funnel_sessions(t, start, end)
    views = distinct_views(
        keep_keys(t.pageviews.filter(F.col(KEY).isNotNull()), sessions, KEY)
    ).select(KEY, "pageview_url", F.col("created_at").alias("pageview_created_at"))
    joined = sessions.join(views, KEY, "left")
    flags = {name: flag(_url() == page) for name, page in PAGE_FLAGS.items()}
    return joined.select(KEY, "pageview_url", "pageview_created_at", *[c.alias(n) for n, c in flags.items()]).orderBy(
        KEY, "pageview_created_at"
    )


def _session_flags(t: ShopTables, steps: dict[str, str], start: str, end: str) -> DataFrame:
    """The funnel's sessions with their reached-step flags, 0 for a session without views."""
    pages = {name: PAGE_FLAGS[src] for name, src in steps.items()}
    # Each session's views shrink to one row where they are read; only those rows are joined.
    reached = session_step_flags(t.pageviews.filter(_url().isin(*set(pages.values()))), {name: _url() == page for name, page in pages.items()})
    return fill_flags(_funnel_sessions(t, start, end).join(reached, KEY, "left"), list(steps)).select(KEY, *steps)


def session_step_flags_as_written(t: ShopTables, start: str = FUNNEL_START, end: str = FUNNEL_END) -> DataFrame:
    """The funnel's sessions, one row each, with the original analysis's step flags."""
    return _session_flags(t, AS_WRITTEN_STEPS, start, end)


def _segment() -> Column:
    return (
        F.when(F.col("saw_homepage") == 1, F.lit("saw_homepage"))
        .when(F.col("saw_custom_lander") == 1, F.lit("saw_custom_lander"))
        .otherwise(F.lit(NO_SEGMENT))
    )


def counts_from_flags(flags: DataFrame) -> DataFrame:
    """Sessions reaching each step per segment, from one row of step flags per session."""
    return funnel_counts(flags, _segment(), STEP_COUNTS)


def rates_from_counts(counts: DataFrame) -> DataFrame:
    """Step-to-step click rates per segment from the step counts."""
    return funnel_rates(counts, ["segment", "sessions"], CLICK_RATES)


def funnel_step_counts(t: ShopTables, start: str = FUNNEL_START, end: str = FUNNEL_END) -> DataFrame:
    """Sessions reaching each step per segment, as the original analysis counts them."""
    return counts_from_flags(_session_flags(t, AS_WRITTEN_STEPS, start, end))


def funnel_click_rates(t: ShopTables, start: str = FUNNEL_START, end: str = FUNNEL_END) -> DataFrame:
    """Step-to-step click rates per segment, as the original analysis computes them."""
    return rates_from_counts(funnel_step_counts(t, start, end))


def funnel_step_counts_corrected(t: ShopTables, start: str = FUNNEL_START, end: str = FUNNEL_END) -> DataFrame:
    """Sessions reaching each step per segment, each step on its own page."""
    return counts_from_flags(_session_flags(t, CORRECTED_STEPS, start, end))


def funnel_click_rates_corrected(t: ShopTables, start: str = FUNNEL_START, end: str = FUNNEL_END) -> DataFrame:
    """Step-to-step click rates per segment from the corrected step counts."""
    return rates_from_counts(funnel_step_counts_corrected(t, start, end))


def session_funnel_pages() -> dict[str, Column]:
    """Every session's funnel flags; either billing page counts as billing."""
    url = _url()
    return {
        "saw_homepage": url == HOME,
        "saw_custom_lander": url == LANDER,
        "product_made_it": url == PRODUCTS,
        "mrfuzzy_made_it": url == MRFUZZY,
        "cart_made_it": url == CART,
        "shipping_made_it": url == SHIPPING,
        "billing_made_it": url.isin(*BILLING_PAGES),
        "thankyou_made_it": url == THANKYOU,
    }


def session_funnel_flags(t: ShopTables) -> DataFrame:
    """Every session with 0/1 flags of the funnel pages it viewed, over all time.

    The pageviews are reduced to one row per session (partially aggregated in the
    map tasks) before they meet the sessions, so the join sees unique keys.
    """
    pages = session_funnel_pages()
    reached = session_step_flags(t.pageviews, pages)
    names = list(pages)
    return fill_flags(t.sessions.select(KEY).join(reached, KEY, "left"), names).select(KEY, *names)


def landing_pages(t: ShopTables) -> DataFrame:
    """The first page of every session with pageviews, by lowest pageview id."""
    return first_pages(t.pageviews)


def landing_funnel_pages() -> dict[str, Column]:
    """Steps of the monthly landing-page funnel."""
    url = _url()
    return {
        "to_products": url == PRODUCTS,
        "to_product_page": url.isin(*PRODUCT_PAGES),
        "to_cart": url == CART,
        "to_shipping": url == SHIPPING,
        "to_billing": url.isin(*BILLING_PAGES),
        "to_thankyou": url == THANKYOU,
    }

LANDING_FUNNEL_RATES = {
    "products_rate": ("to_products", "sessions"),
    "product_page_rate": ("to_product_page", "to_products"),
    "cart_rate": ("to_cart", "to_product_page"),
    "shipping_rate": ("to_shipping", "to_cart"),
    "billing_rate": ("to_billing", "to_shipping"),
    "thankyou_rate": ("to_thankyou", "to_billing"),
}


def _landing_and_steps(t: ShopTables) -> DataFrame:
    """One row per session with pageviews: its landing page and reached-step flags.

    A single aggregate over the pageviews gives both, so the clickstream is read and
    shuffled once.
    """
    views = t.pageviews.filter(F.col(KEY).isNotNull())
    return views.groupBy(KEY).agg(
        F.min_by("pageview_url", "website_pageview_id").alias("landing_page"),
        *[F.max(flag(p)).alias(n) for n, p in landing_funnel_pages().items()],
    )


def landing_page_funnel(t: ShopTables) -> DataFrame:
    """Monthly sessions reaching each funnel step, per landing page, over all time."""
    per_session = t.sessions.select(KEY, "created_at").join(_landing_and_steps(t), KEY, "inner")
    return per_session.groupBy(*period_columns("created_at", "month"), "landing_page").agg(
        F.count(KEY).alias("sessions"),
        *[F.count_if(F.col(n) == 1).alias(n) for n in landing_funnel_pages()],
    )


def landing_page_funnel_rates(t: ShopTables) -> DataFrame:
    """Monthly step-to-step click rates of the funnel from each landing page."""
    return funnel_rates(
        landing_page_funnel(t), ["yr", "mth", "landing_page", "sessions"], LANDING_FUNNEL_RATES
    )


def landing_page_monthly_conversion(t: ShopTables) -> DataFrame:
    """Monthly sessions, orders and conversion per landing page."""
    landing = first_pages(t.pageviews).select(KEY, "landing_page")
    per_session = (
        t.sessions.select(KEY, "created_at")
        .join(landing, KEY, "inner")
        .join(order_totals(t.orders).select(KEY, "orders"), KEY, "left")
    )
    return (
        per_session.groupBy(*period_columns("created_at", "month"), "landing_page")
        .agg(
            F.count(KEY).alias("sessions"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        )
        .withColumn("conversion_rate", rate("orders", "sessions"))
    )


def monthly_page_clickthrough(t: ShopTables) -> DataFrame:
    """Per page and month: sessions that viewed it, went on to another page, and ordered."""
    counts = page_clickthrough(t.pageviews, order_totals(t.orders), "month")
    return counts.select(
        "pageview_url",
        "yr",
        "mth",
        "sessions_to_page",
        "clicked_to_next_page",
        rate("clicked_to_next_page", "sessions_to_page").alias("clickthrough_rate"),
        "orders",
        rate("orders", "sessions_to_page").alias("page_to_order_rate"),
    )


def ordered_funnel(t: ShopTables) -> DataFrame:
    """Quarterly sessions that pass the funnel's steps in order, and how long each step takes them.

    The median and the 90% point are sketched, within a hundredth of a percent of all ranks.
    """
    steps = {"products": [PRODUCTS], "product_page": PRODUCT_PAGES, "cart": [CART], "shipping": [SHIPPING], "billing": BILLING_PAGES, "thankyou": [THANKYOU]}
    passed = t.sessions.select(KEY, "created_at").join(steps_in_order(t.pageviews, list(steps.values())), KEY)
    each = [
        F.struct(F.lit(k).alias("step"), F.lit(name).alias("step_name"), (F.size("seconds") >= k - 1).alias("reached"), (F.get("seconds", F.lit(k - 2)) if k > 1 else F.lit(None).cast("double")).alias("took"))
        for k, name in enumerate(["landing", *steps], start=1)
    ]
    counts = (
        passed.select(*period_columns("created_at", "quarter"), F.inline(F.array(*each)))
        .groupBy("yr", "qtr", "step", "step_name")
        .agg(
            F.count_if("reached").alias("sessions"),
            F.percentile_approx("took", 0.5).alias("median_seconds"),
            F.percentile_approx("took", 0.9).alias("p90_seconds"),
        )
    )
    before = F.lag("sessions").over(Window.partitionBy("yr", "qtr").orderBy("step"))
    return counts.withColumn("step_rate", rate("sessions", before)).select(
        "yr", "qtr", "step", "step_name", "sessions", "step_rate", "median_seconds", "p90_seconds"
    )
