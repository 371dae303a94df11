"""Whether the shop's tables agree with each other: ten checks, and the rows that fail them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import keep_keys
from shoplens.plans.defaults import THANKYOU
from shoplens.sources.catalog import save_table
from shoplens.sources.tables import ShopTables

SESSION = "website_session_id"

# Check -> a table, its column that names a row elsewhere, and the table where that row must be.
REFERENCES = {
    "pageview_session": ("website_pageviews", SESSION, "website_sessions"),
    "order_session": ("shop_orders", SESSION, "website_sessions"),
    "item_order": ("order_items", "order_id", "shop_orders"),
    "item_product": ("order_items", "product_id", "products"),
    "refund_item": ("order_item_refunds", "order_item_id", "order_items"),
}
ORDER_CHECKS = ("order_price", "order_count", "order_lead")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, parts)


def _dangling(rows: DataFrame, reference: str, owner: DataFrame) -> DataFrame:
    """The rows that name a row which isn't there.

    The distinct names are looked up, so a session with very many pageviews is one row in the join.
    """
    named = rows.select(reference).filter(F.col(reference).isNotNull()).distinct()
    return keep_keys(rows, named.join(owner.select(reference), reference, "left_anti"), reference)


def _wrong_orders(t: ShopTables) -> DataFrame:
    """Orders that differ from their items, once for each check that they fail."""
    lead = F.col("is_primary_item") == 1
    items = t.items.groupBy("order_id").agg(
        F.sum("price_usd").alias("items_usd"),
        F.count(F.lit(1)).alias("items"),
        F.count_if(lead).alias("leads"),
        F.max(F.when(lead, F.col("product_id"))).alias("lead_id"),
    )
    right = {
        "order_price": F.col("price_usd") == F.coalesce("items_usd", F.lit(0)),
        "order_count": F.col("items_purchased") == F.coalesce("items", F.lit(0)),
        "order_lead": (F.col("leads") == 1) & (F.col("lead_id") == F.col("primary_product_id")),
    }
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(holds, F.lit(False)), F.lit(check)) for check, holds in right.items()]))
    return t.orders.join(items, "order_id", "left").select(F.explode(failed).alias("check_name"), F.col("order_id").alias("row_id"))


def _refunded_items(t: ShopTables) -> DataFrame:
    paid = t.refunds.filter(F.col("order_item_id").isNotNull()).groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("refunds"))
    return t.items.select("order_item_id", "price_usd").join(paid, "order_item_id")


def _thanked_sessions(t: ShopTables) -> DataFrame:
    return t.pageviews.filter((F.col("pageview_url") == THANKYOU) & F.col(SESSION).isNotNull()).select(SESSION).distinct()


def failing_rows(t: ShopTables) -> DataFrame:
    """``check_name`` and ``row_id`` of every row that fails a check; a row can fail several."""

    def failed(check: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(check).alias("check_name"), F.col(rows.columns[0]).alias("row_id"))

    dangling = []
    for check, (table, reference, owner) in REFERENCES.items():
        rows = t.table(table)
        key = rows.columns[0]
        # Only pageviews can be delivered twice.
        dangling.append(failed(check, _dangling(rows.select(key, reference), reference, t.table(owner)).select(key).distinct()))
    return _union([
        *dangling,
        _wrong_orders(t),
        failed("refund_amount", _refunded_items(t).filter("refunds > price_usd")),
        failed("thankyou_order", _thanked_sessions(t).join(t.orders.select(SESSION), SESSION, "left_anti")),
    ])


def _rows_checked(t: ShopTables) -> DataFrame:
    def counted(check: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.lit(check).alias("check_name"), F.count(F.lit(1)).alias("rows_checked"))

    naming = {}
    for check, (table, reference, _) in REFERENCES.items():
        rows = t.table(table).filter(F.col(reference).isNotNull())
        naming[check] = rows.select("website_pageview_id").distinct() if table == "website_pageviews" else rows
    rest = {**dict.fromkeys(ORDER_CHECKS, t.orders), "refund_amount": _refunded_items(t), "thankyou_order": _thanked_sessions(t)}
    return _union([counted(check, rows) for check, rows in {**naming, **rest}.items()])


def storefront_audit(t: ShopTables, database: str) -> DataFrame:
    """Write all failing rows to ``<database>.failing_rows``; returns each check's rows and failures."""
    failures = save_table(failing_rows(t), database, "failing_rows").groupBy("check_name").agg(F.count(F.lit(1)).alias("failed"))
    return _rows_checked(t).join(failures, "check_name", "left").select(
        "check_name", "rows_checked", F.coalesce("failed", F.lit(0)).cast("long").alias("rows_failed")
    )
