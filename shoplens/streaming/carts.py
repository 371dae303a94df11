"""Carts that visitors opened and haven't bought, kept current as sessions, views and orders arrive.

What is known only ever moves one way: a cart's first view can become earlier, its furthest step
later, and its visitor's latest order later, so a cart that was bought stays bought. Each batch
therefore appends what it knows, and readers take the minimum or maximum. A batch that comes again, a
pageview delivered twice and rows in any order all leave the result as it is.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.joins import keep_keys
from shoplens.plans.defaults import BILLING_PAGES, CART, PRODUCT_PAGES, SHIPPING
from shoplens.streaming.dedupe import BUCKET, GrowingTable, id_range

KEY = "website_session_id"

# Session or user ids per stored range.
DEFAULT_BUCKET_IDS = 1 << 22

# Stands for the id of a view that has none, and comes before all others.
NO_ID = -(1 << 63)

STEPS = ("cart", "shipping", "billing")
CART_PAGES = (CART, SHIPPING, *BILLING_PAGES, *PRODUCT_PAGES)

PAGE = T.StructType([T.StructField("website_pageview_id", T.LongType()), T.StructField("pageview_url", T.StringType())])
VISITS = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("cart_at", T.TimestampNTZType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("product", PAGE),
    ]
)
CARTS = T.StructType([*VISITS.fields, T.StructField("bought", T.BooleanType())])
BUYERS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("ordered_at", T.TimestampNTZType())])


def _known(rows: DataFrame) -> DataFrame:
    """All that the rows of each session say, in one row.

    The latest view of each product page is a column of its own until the end: Spark combines plain
    numbers by hash, but would sort all rows to find the latest of structs with text.
    """
    latest = ["user_id", "step", *(["bought"] if "bought" in rows.columns else [])]
    view, url = F.col("product.website_pageview_id"), F.col("product.pageview_url")
    by_page = {f"view_{i}": page for i, page in enumerate(PRODUCT_PAGES)}
    found = rows.groupBy(KEY).agg(
        F.min("cart_at").alias("cart_at"),
        *[F.max(c).alias(c) for c in latest],
        *[F.max(F.when(url == page, F.coalesce(view, F.lit(NO_ID)))).alias(c) for c, page in by_page.items()],
    )
    seen = [F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias(PAGE.names[0]), F.lit(page).alias(PAGE.names[1]))) for c, page in by_page.items()]
    return found.withColumn("product", F.greatest(*seen)).drop(*by_page)


def _last_orders(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.max("ordered_at").alias("ordered_at"))


def _was_bought() -> Column:
    return F.coalesce(F.col("ordered_at") >= F.col("cart_at"), F.lit(False))


class AbandonedCarts:
    """The open carts under ``folder``, updated by one batch at a time.

    Visits are stored by ranges of session ids, buyers and carts by ranges of user ids. A batch reads
    only the ranges that it falls in.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_ids: int = DEFAULT_BUCKET_IDS):
        self.bucket_ids = bucket_ids
        self._visits = GrowingTable(spark, f"{folder}/visits", VISITS, [BUCKET])
        self._buyers = GrowingTable(spark, f"{folder}/buyers", BUYERS, [BUCKET])
        self._carts = GrowingTable(spark, f"{folder}/carts", CARTS, [BUCKET])

    def _add(self, table: GrowingTable, rows: DataFrame, key: str) -> None:
        # Whole ranges go to a task together, as each task writes a file for every range that it has.
        table.add(rows.withColumn(BUCKET, id_range(key, self.bucket_ids)).hint("rebalance", BUCKET))

    def _near(self, table: GrowingTable, keys: DataFrame, key: str) -> DataFrame:
        """The rows of these keys that are stored by now."""
        ranges = [r[0] for r in keys.select(id_range(key, self.bucket_ids)).distinct().collect()]
        stored = table.rows().filter(F.col(BUCKET).isin(ranges)).drop(BUCKET)
        return stored.limit(0) if stored.isEmpty() else keep_keys(stored, keys, key)

    def merge(self, sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> None:
        """Take in one batch of rows of the three tables; any of them may be empty."""
        url = F.col("pageview_url")
        step = F.when(url == CART, 0).when(url == SHIPPING, 1).when(url.isin(*BILLING_PAGES), 2)
        seen = pageviews.filter(url.isin(*CART_PAGES) & F.col(KEY).isNotNull()).select(
            KEY,
            F.when(url == CART, F.col("created_at")).alias("cart_at"),
            step.alias("step"),
            F.when(url.isin(*PRODUCT_PAGES), F.struct("website_pageview_id", "pageview_url")).alias("product"),
        )
        # These rows, and the carts among them, are read several times. They wait on disk, as joins need the memory.
        arrived = _known(sessions.select(KEY, "user_id").unionByName(seen, allowMissingColumns=True)).persist(StorageLevel.DISK_ONLY)
        ordered = _last_orders(orders.select("user_id", F.col("created_at").alias("ordered_at")))
        # Visits that this batch tells more about, against all orders of their visitors.
        earlier = self._near(self._visits, arrived, KEY)
        told = _known(earlier.unionByName(arrived)).filter("user_id is not null and cart_at is not null").persist(StorageLevel.DISK_ONLY)
        try:
            self._add(self._buyers, ordered, "user_id")
            buyers = _last_orders(self._near(self._buyers, told, "user_id"))
            changed = told.join(buyers, "user_id", "left").withColumn("bought", _was_bought())
            # Carts stored earlier, against this batch's orders.
            waiting = _known(self._near(self._carts, ordered, "user_id")).filter("not bought")
            sold = waiting.join(ordered, "user_id").filter(_was_bought()).withColumn("bought", F.lit(True))
            self._add(self._carts, changed.select(*CARTS.names).unionByName(sold.select(*CARTS.names)), "user_id")
            # Last, as Spark computes again what it keeps of a table that is written to.
            self._add(self._visits, arrived, KEY)
        finally:
            told.unpersist()
            arrived.unpersist()

    def read(self) -> DataFrame:
        """One row per session with a cart that its visitor hasn't bought since."""
        return _known(self._carts.rows()).filter("not bought").select(
            KEY, "user_id", "cart_at",
            F.element_at(F.array(*map(F.lit, STEPS)), F.col("step") + 1).alias("furthest_step"),
            F.col("product.pageview_url").alias("product_page"),
        )
