"""Product operators: revenue and margin trends, per-product sales and cross-selling.

Margin is the sum of per-item differences, so an item with an unknown cost adds to
revenue but not to margin. Cross-sell flags are reduced per order before the report
aggregate, which keeps every count a plain sum with no distinct expansion.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import MARGIN_T, MONEY_T, period_columns, rate


def _margin():
    return F.col("price_usd") - F.col("cogs_usd")


def product_margin_trend(
    items: DataFrame,
    grain: str,
    products: Mapping[str, int],
    product_col: str = "product_id",
    time_col: str = "created_at",
) -> DataFrame:
    """Per period: ``<name>_rev`` and ``<name>_margin`` per named product, then totals."""
    aggs = []
    for name, pid in products.items():
        is_p = F.col(product_col) == pid
        aggs.append(F.sum(F.when(is_p, F.col("price_usd"))).cast(MONEY_T).alias(f"{name}_rev"))
        aggs.append(F.sum(F.when(is_p, _margin())).cast(MARGIN_T).alias(f"{name}_margin"))
    aggs.append(F.sum("price_usd").cast(MONEY_T).alias("total_revenue"))
    aggs.append(F.sum(_margin()).cast(MARGIN_T).alias("total_margin"))
    return items.groupBy(*period_columns(time_col, grain)).agg(*aggs)


def product_sales(
    items: DataFrame, grain: str, product_col: str = "product_id", time_col: str = "created_at"
) -> DataFrame:
    """Per period and product: items sold, revenue and margin."""
    return items.groupBy(*period_columns(time_col, grain), F.col(product_col)).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("price_usd").cast(MONEY_T).alias("revenue"),
        F.sum(_margin()).cast(MARGIN_T).alias("margin"),
    )


def add_ons(items: DataFrame, order_col: str = "order_id") -> DataFrame:
    """Cross-sold items only: (order, add-on product)."""
    return items.filter(F.col("is_primary_item") == 0).select(
        order_col, F.col("product_id").alias("cross_sell_product_id")
    )


def cross_sell(
    orders: DataFrame,
    items: DataFrame,
    add_on_products: Mapping[str, int],
    group_col: str = "primary_product_id",
    order_col: str = "order_id",
) -> DataFrame:
    """Per group: orders, and per named add-on the orders carrying it and their share.

    Add-ons are filtered before the join, so orders without any stay in the total.
    """
    flags = (
        add_ons(items, order_col)
        .groupBy(order_col)
        .agg(
            *[
                F.max(F.when(F.col("cross_sell_product_id") == pid, 1).otherwise(0)).alias(name)
                for name, pid in add_on_products.items()
            ]
        )
    )
    per_order = orders.select(order_col, group_col).join(flags, order_col, "left")
    counts = per_order.groupBy(group_col).agg(
        F.count(order_col).alias("total_orders"),
        *[F.count_if(F.col(name) == 1).alias(name) for name in add_on_products],
    )
    return counts.select(
        group_col,
        "total_orders",
        *add_on_products,
        *[rate(name, "total_orders").alias(f"{name}_rate") for name in add_on_products],
    )


def attach_rates(
    orders: DataFrame,
    items: DataFrame,
    grain: str,
    group_col: str = "primary_product_id",
    order_col: str = "order_id",
    time_col: str = "created_at",
) -> DataFrame:
    """Per period, primary product and add-on product: orders, orders with it, attach rate."""
    periods = period_columns(time_col, grain)
    grouped = orders.select(order_col, *periods, group_col)
    keys = [c for c in grouped.columns if c != order_col]
    totals = grouped.groupBy(*keys).agg(F.count(order_col).alias("primary_orders"))
    with_addon = (
        grouped.join(add_ons(items, order_col), order_col, "inner")
        .groupBy(*keys, "cross_sell_product_id")
        .agg(F.count_distinct(order_col).alias("orders_with_addon"))
    )
    return with_addon.join(totals, keys, "inner").select(
        *keys,
        "cross_sell_product_id",
        "primary_orders",
        "orders_with_addon",
        rate("orders_with_addon", "primary_orders").alias("attach_rate"),
    )
