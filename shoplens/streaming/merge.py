"""Incremental upkeep of per-session outcomes and monthly traffic, batch by batch.

Sessions and orders arrive in batches, in either order: an order may come before its session, and
a session may start in a month long past. Three Parquet tables hold what has arrived:

* ``sessions`` and ``orders``: every row once, in folders by session-id range and batch;
* ``changes``: what each batch added to each month's sessions, orders and revenue.

Rows are only added. A batch is compared with the id ranges it falls in, and its changes are
written last: a batch without them was cut off, and its rows don't count. So a batch that comes again
changes nothing, and a stopped run resumes after the last whole batch. The monthly table is the
sum of the changes; the outcomes join sessions and orders when they are read.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.measures import MONEY_T, period_columns, rate
from shoplens.operators.traffic import session_outcomes
from shoplens.streaming.dedupe import BUCKET, GrowingTable, id_range, not_stored

KEY = "website_session_id"
BATCH = "batch"

# Session ids per stored range. A batch of recent arrivals falls in the newest one or two.
DEFAULT_BUCKET_IDS = 1 << 22

SESSIONS_KEPT = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in ("utm_source", "utm_campaign", "http_referer", "device_type")],
    ]
)
ORDERS_KEPT = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField(KEY, T.LongType()), T.StructField("price_usd", T.DecimalType(12, 2))]
)
# A batch has one row without a month, which holds the ids that it reached in growing tables.
CHANGES = T.StructType(
    [
        T.StructField("yr", T.IntegerType()),
        T.StructField("mth", T.IntegerType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(22, 2)),
        T.StructField("last_session_id", T.LongType()),
        T.StructField("last_order_id", T.LongType()),
    ]
)

# Progress before anything was taken: below every id.
NOTHING_YET = (-(2**63), -(2**63))


class SessionOutcomeMerger:
    """Merges batches of sessions and orders into the tables under ``folder``, one batch at a time."""

    def __init__(self, spark: SparkSession, folder: str, bucket_ids: int = DEFAULT_BUCKET_IDS):
        self.spark, self.bucket_ids = spark, bucket_ids
        self._sessions = GrowingTable(spark, f"{folder}/sessions", SESSIONS_KEPT, [BUCKET, BATCH])
        self._orders = GrowingTable(spark, f"{folder}/orders", ORDERS_KEPT, [BUCKET, BATCH])
        self._changes = GrowingTable(spark, f"{folder}/changes", CHANGES, [BATCH])

    def _whole(self, table: GrowingTable) -> DataFrame:
        """The rows of batches that were merged to their end."""
        return table.rows().join(self._changes.rows().select(BATCH).distinct(), BATCH, "left_semi")

    def progress(self) -> tuple[int, int]:
        """The highest session id and order id that :meth:`merge_through` has reached."""
        last = self._changes.rows().agg(F.max("last_session_id"), F.max("last_order_id")).first()
        return tuple(known if known is not None else none for known, none in zip(last, NOTHING_YET))

    def merge_through(self, sessions: DataFrame, orders: DataFrame, session_id: int | None, order_id: int | None) -> bool:
        """Merge what two growing tables hold beyond the last merge, up to the given ids.

        False, and neither table is read, when both ids were reached before. Rows are taken by
        their own ids, which rise with arrival; None stands for a table without rows.
        """
        done = self.progress()
        reached = tuple(before if last is None else max(before, last) for before, last in zip(done, (session_id, order_id)))
        if reached == done:
            return False
        arrived = [
            df.filter((F.col(c) > low) & (F.col(c) <= high))
            for df, c, low, high in zip((sessions, orders), (KEY, "order_id"), done, reached)
        ]
        self.merge(*arrived, reached)
        return True

    def merge(self, sessions: DataFrame, orders: DataFrame, progress: tuple[int, int] = (None, None)) -> None:
        """Merge one batch, and keep the progress with it if given.

        ``sessions`` has the session table's columns, ``orders`` at least ``order_id``,
        ``website_session_id`` and ``price_usd``. Orders without a session are left out.
        """
        batch = f"b{uuid.uuid4().hex}"
        own = {BUCKET: id_range(KEY, self.bucket_ids), BATCH: F.lit(batch)}
        arrived = [sessions.select(*SESSIONS_KEPT.fieldNames()), orders.select(*ORDERS_KEPT.fieldNames()).filter(F.col(KEY).isNotNull())]
        arrived = [df.withColumns(own) for df in arrived]
        touched = [r[0] for r in arrived[0].select(BUCKET).union(arrived[1].select(BUCKET)).distinct().collect()]
        near = F.col(BUCKET).isin(touched)
        old = [self._whole(table).filter(near) for table in (self._sessions, self._orders)]
        # An order is known by its own id, whatever session it names, so its range doesn't tell where its copies are.
        new_orders = arrived[1].dropDuplicates(["order_id"]).join(old[1].select("order_id"), "order_id", "left_anti")
        unknown = [not_stored(arrived[0], old[0], KEY), new_orders]
        with ThreadPoolExecutor(2) as pool:  # two independent Spark jobs
            list(pool.map(GrowingTable.add, (self._sessions, self._orders), unknown))
        new = [table.rows().filter(near & (F.col(BATCH) == batch)) for table in (self._sessions, self._orders)]

        # New orders of any session, and old orders whose session has come now.
        month = ["created_at", KEY]
        matched = new[1].join(old[0].select(*month).unionByName(new[0].select(*month)), KEY).unionByName(old[1].join(new[0].select(*month), KEY))
        none = F.lit(0).cast("long")
        added = new[0].select("created_at", F.lit(1).alias("sessions"), none.alias("orders"), F.lit(None).cast(MONEY_T).alias("revenue")).unionByName(
            matched.select("created_at", none.alias("sessions"), F.lit(1).alias("orders"), F.col("price_usd").cast(MONEY_T).alias("revenue"))
        )
        by_month = added.groupBy(*period_columns("created_at", "month")).agg(
            F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_T).alias("revenue")
        )
        reached = self.spark.createDataFrame([progress], "last_session_id long, last_order_id long")
        changes = by_month.unionByName(reached, allowMissingColumns=True).withColumn(BATCH, F.lit(batch))
        self._changes.add(changes.coalesce(1))

    def outcomes(self) -> DataFrame:
        """Every session that has come, with its orders and revenue."""
        found = session_outcomes(self._whole(self._sessions), self._whole(self._orders))
        return found.select(*SESSIONS_KEPT.fieldNames(), "orders", "revenue")

    def monthly(self) -> DataFrame:
        """Monthly sessions, orders, conversion and revenue."""
        return (
            self._changes.rows()
            .filter(F.col("yr").isNotNull())
            .groupBy("yr", "mth")
            .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_T).alias("revenue"))
            .select("yr", "mth", "sessions", "orders", rate("orders", "sessions").alias("conversion_rate"), "revenue")
        )
