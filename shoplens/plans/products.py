"""Product reports: revenue and margin trends, per-product sales, product-page
click-through and cross-selling.

Item-level reports take the item's own time; click-through takes the view's time;
cross-sell reports take the order's time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import MARGIN_T, MONEY_T, flag, money_ratio, period_columns, rate, share, ts
from shoplens.operators.baskets import association_rules
from shoplens.operators.funnels import page_clickthrough
from shoplens.operators.joins import single_value
from shoplens.operators.pages import distinct_views
from shoplens.operators.products import (
    add_ons,
    attach_rates,
    cross_sell,
    product_margin_trend,
    product_sales,
)
from shoplens.operators.spikes import unusual_runs
from shoplens.operators.traffic import order_totals, session_outcomes
from shoplens.plans.defaults import CROSS_SELL_PRODUCTS, CROSS_SELL_START, PRODUCT_NAMES, PRODUCT_PAGES, PRODUCTS_PAGE
from shoplens.sources.tables import ShopTables

# A rule's products must be owned together by this share of all buyers.
MIN_SUPPORT = Decimal("0.001")


def monthly_product_margin(t: ShopTables) -> DataFrame:
    """Monthly revenue and margin of the four named products, and of all items, sorted."""
    return product_margin_trend(t.items, "month", PRODUCT_NAMES).orderBy("yr", "mth")


def monthly_product_sales(t: ShopTables) -> DataFrame:
    """Monthly items sold, revenue and margin, one row per product and month."""
    return product_sales(t.items, "month")


def quarterly_product_margin(t: ShopTables) -> DataFrame:
    """Quarterly items, revenue, margin and margin share per product, with its name.

    The product list is a dimension of a handful of rows; the join is left to the
    planner, which broadcasts it on its measured file size.
    """
    sales = product_sales(t.items, "quarter")
    names = t.products.select("product_id", "product_name")
    return sales.join(names, "product_id", "left").select(
        "yr", "qtr", "product_id", "product_name", "items_sold", "revenue", "margin",
        share("margin", "revenue").alias("margin_rate"),
    )


def monthly_net_margin(t: ShopTables) -> DataFrame:
    """Monthly revenue and margin per product after refunds, which count in the month of the sale.

    Refunds of no known item have rows of their own, without a product, in the month they were paid.
    """
    month = [c.alias(n) for c, n in zip(period_columns("created_at", "month"), ("yr", "mth"))]
    paid = t.refunds.groupBy("order_item_id", *month).agg(F.sum("refund_amount_usd").cast(MONEY_T).alias("refunds"))
    # An item has refunds in a few months at most.
    of_item = (
        paid.filter(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id")
        .agg(F.collect_list(F.struct("yr", "mth", "refunds")).alias("paid"), F.sum("refunds").cast(MONEY_T).alias("refunds"))
    )
    nothing = F.lit(0).cast(MONEY_T)

    def entry(yr, mth, refunds, sold: bool) -> Column:
        return F.struct(
            yr.alias("yr"), mth.alias("mth"), F.when(F.lit(sold), F.col("product_id")).alias("product_id"),
            F.lit(int(sold)).alias("sold"),
            (F.col("paid").isNotNull().cast("int") if sold else F.lit(0)).alias("refunded"),
            F.coalesce(F.when(F.lit(sold), F.col("price_usd").cast(MONEY_T)), nothing).alias("revenue"),
            F.coalesce(F.when(F.lit(sold), (F.col("price_usd") - F.col("cogs_usd")).cast(MONEY_T)), nothing).alias("margin"),
            F.coalesce(refunds, nothing).alias("refunds"),
        )

    rows = (
        t.items.select("order_item_id", "product_id", "price_usd", "cogs_usd", "created_at", F.lit(True).alias("sale"))
        .join(of_item, "order_item_id", "full")
        .select(
            F.inline(
                F.when(F.col("sale"), F.array(entry(*period_columns("created_at", "month"), F.col("refunds"), True))).otherwise(
                    F.transform("paid", lambda x: entry(x["yr"], x["mth"], x["refunds"], False))
                )
            )
        )
    )
    keyless = paid.filter(F.col("order_item_id").isNull()).select("yr", "mth", "refunds")
    return (
        rows.unionByName(keyless, allowMissingColumns=True)
        .groupBy("yr", "mth", "product_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sold", "refunded", "revenue", "margin", "refunds")])
        .select(
            "yr", "mth", "product_id",
            F.col("sold").alias("items_sold"),
            F.col("refunded").alias("items_refunded"),
            rate("refunded", "sold").alias("refund_rate"),
            F.col("revenue").cast(MONEY_T).alias("revenue"),
            F.col("refunds").cast(MONEY_T).alias("refunds"),
            (F.col("revenue") - F.col("refunds")).cast(MARGIN_T).alias("net_revenue"),
            (F.col("margin") - F.col("refunds")).cast("decimal(24,2)").alias("net_margin"),
        )
    )


def refund_spikes(t: ShopTables) -> DataFrame:
    """For each product, the run of sale days whose items were refunded most unusually often."""
    refunded = t.refunds.filter(F.col("order_item_id").isNotNull()).select("order_item_id", F.lit(1).alias("refunded")).distinct()
    days = (
        t.items.select("order_item_id", "product_id", F.unix_date(F.to_date("created_at")).alias("day"))
        .join(refunded, "order_item_id", "left")
        .groupBy("product_id", "day")
        .agg(F.count(F.lit(1)).alias("sold"), F.count("refunded").alias("refunded"))
    )
    return (
        unusual_runs(days, "product_id", "day", "sold", "refunded")
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "product_id", "product_name",
            F.date_from_unix_date("from_day").alias("from_day"),
            F.date_from_unix_date("to_day").alias("to_day"),
            F.col("sold").alias("items_sold"),
            F.col("refunded").alias("items_refunded"),
            rate("refunded", "sold").alias("refund_rate"),
            rate("other_refunded", "other_sold").alias("usual_rate"),
            "score",
        )
    )


def sales_seasonality(t: ShopTables) -> DataFrame:
    """Every month's revenue, its trend, and how far the month and its like lie above or below it.

    The trend is the centred average of 12 months, so a season doesn't count in it. After the
    first step there is one row per month.
    """
    number = F.year("created_at") * 12 + F.month("created_at") - 1
    sold = t.items.groupBy(number.alias("month")).agg(F.sum("price_usd").cast(MONEY_T).alias("revenue"))
    calendar = sold.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("month"))
    months = calendar.join(sold, "month", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(MONEY_T)))
    by_month = Window.orderBy("month")
    inner = by_month.rowsBetween(-5, 5)
    ends = F.lag("revenue", 6).over(by_month) + F.lead("revenue", 6).over(by_month)
    trend = (F.sum("revenue").over(inner) * 2 + ends).cast("double") / 24
    ratio = F.try_divide(F.col("revenue").cast("double"), F.col("trend"))
    return (
        months.withColumn("trend", trend)
        .withColumn("seasonal_ratio", ratio)
        .select(
            F.floor(F.col("month") / 12).cast("int").alias("yr"),
            (F.col("month") % 12 + 1).alias("mth"),
            "revenue", "trend", "seasonal_ratio",
            F.avg("seasonal_ratio").over(Window.partitionBy(F.col("month") % 12)).alias("seasonal_index"),
        )
    )


def product_page_views(t: ShopTables, page: str = PRODUCTS_PAGE) -> DataFrame:
    """Every distinct view of the products page: session, view id and time."""
    views = distinct_views(t.pageviews.filter(F.col("pageview_url") == page))
    return views.select(
        "website_session_id",
        "website_pageview_id",
        F.col("created_at").alias("saw_product_page_at"),
    )


def product_clickthrough_from(views: DataFrame, t: ShopTables) -> DataFrame:
    """Monthly product-page click-through from stored product-page views.

    ``views`` has the columns of :func:`product_page_views`; the sessions' other
    pageviews and orders come from the raw tables.
    """
    page_views = views.select(
        "website_session_id",
        "website_pageview_id",
        F.lit(PRODUCTS_PAGE).alias("pageview_url"),
        F.col("saw_product_page_at").alias("created_at"),
    )
    counts = page_clickthrough(
        page_views, order_totals(t.orders), "month", all_views=t.pageviews
    ).drop("pageview_url")
    # A month whose only product-page views have no session still gets its row.
    months = page_views.select(*period_columns("created_at", "month")).distinct()
    filled = months.join(counts, ["yr", "mth"], "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
         for c in ("sessions_to_page", "clicked_to_next_page", "orders")}
    )
    return filled.select(
        "yr",
        "mth",
        F.col("sessions_to_page").alias("sessions_to_product"),
        "clicked_to_next_page",
        rate("clicked_to_next_page", "sessions_to_page").alias("clickthrough_rate"),
        "orders",
        rate("orders", "sessions_to_page").alias("prod_to_order_rate"),
    )


def monthly_product_clickthrough(t: ShopTables) -> DataFrame:
    """Monthly sessions reaching the products page, clicking on, ordering, and both rates."""
    return product_clickthrough_from(product_page_views(t), t)


def product_launch_impact(t: ShopTables) -> DataFrame:
    """Monthly sessions, visits to the product's page, orders and revenue, before and after each launch.

    Every session counts for every product. Sessions are first added up by month and by the
    launches that lie behind them, so only those few sums are repeated for each product.
    """
    listed = t.products.select("product_id", "product_name", F.col("created_at").alias("launched_at")).distinct()
    launches = single_value(t.products.agg(F.collect_set("created_at")))
    pages = dict(zip(PRODUCT_NAMES.values(), PRODUCT_PAGES))
    seen = (
        t.pageviews.filter(F.col("pageview_url").isin(*PRODUCT_PAGES) & F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(*[F.max(flag(F.col("pageview_url") == page)).alias(f"saw_{product}") for product, page in pages.items()])
    )
    sums = (
        session_outcomes(t.sessions, t.orders)
        .join(seen, "website_session_id", "left")
        .withColumn("launches", launches)
        .withColumn("launched", F.size(F.filter("launches", lambda at: at <= F.col("created_at"))))
        .groupBy(*period_columns("created_at", "month"), "launched")
        .agg(
            F.min("created_at").alias("began_at"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(MONEY_T).alias("revenue"),
            *[F.coalesce(F.sum(f"saw_{product}"), F.lit(0)).alias(f"saw_{product}") for product in pages],
        )
    )
    # One entry per month, and one more for each launch within a month.
    months = single_value(sums.agg(F.collect_list(F.struct(*sums.columns))))
    visits = F.coalesce(*[F.when(F.col("product_id") == product, F.col(f"saw_{product}")) for product in pages])
    return (
        listed.withColumn("months", months)
        .select("product_id", "product_name", "launched_at", F.inline("months"))
        .withColumn("period", F.when(F.col("began_at") < F.col("launched_at"), "before").otherwise("after"))
        .groupBy("product_id", "product_name", "yr", "mth", "period")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum(visits).alias("sessions_to_product_page"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(MONEY_T).alias("revenue"),
        )
        .select(
            "product_id", "product_name", "yr", "mth", "period", "sessions", "sessions_to_product_page", "orders",
            rate("orders", "sessions").alias("conversion_rate"),
            "revenue",
            money_ratio("revenue", "sessions").alias("revenue_per_session"),
        )
    )


def primary_product_orders(t: ShopTables, since: str = CROSS_SELL_START) -> DataFrame:
    """Orders placed after a date, with their lead product."""
    return t.orders.filter(F.col("created_at") > ts(since)).select(
        "order_id", "primary_product_id", F.col("created_at").alias("ordered_at")
    )


def cross_sell_pairs_from(primary: DataFrame, t: ShopTables) -> DataFrame:
    """Each order with each of its add-on items, or one row with none."""
    return primary.join(add_ons(t.items), "order_id", "left").select(
        "order_id", "primary_product_id", "ordered_at", "cross_sell_product_id"
    )


def cross_sell_pairs(t: ShopTables, since: str = CROSS_SELL_START) -> DataFrame:
    """Orders after a date with each of their cross-sold add-on items."""
    return cross_sell_pairs_from(primary_product_orders(t, since), t)


def cross_sell_matrix_from(primary: DataFrame, t: ShopTables) -> DataFrame:
    """Per primary product: orders, and count and share of them with each add-on."""
    return cross_sell(primary, t.items, CROSS_SELL_PRODUCTS)


def cross_sell_matrix(t: ShopTables, since: str = CROSS_SELL_START) -> DataFrame:
    """Per primary product since a date: orders and their cross-sell counts and rates."""
    return cross_sell_matrix_from(primary_product_orders(t, since), t)


def quarterly_cross_sell(t: ShopTables) -> DataFrame:
    """Quarterly attach rate of every add-on product to every primary product."""
    return attach_rates(t.orders, t.items, "quarter")


def basket_rules(t: ShopTables, min_support: Decimal = MIN_SUPPORT) -> DataFrame:
    """Which products buyers own together over all their orders, as rules with support and lift."""
    owned = t.orders.select("order_id", "user_id").join(t.items.select("order_id", "product_id"), "order_id").select("user_id", "product_id").distinct()
    baskets = owned.groupBy("user_id").agg(F.collect_list("product_id").alias("products")).select("products")
    return association_rules(baskets, "products", min_support)
