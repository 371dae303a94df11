"""Structured Streaming jobs over the shop's tables read as unbounded file streams.

Each job hands its micro-batches to a merge (``foreachBatch``) that counts every row
once, and keeps all state in Parquet tables under the shared folder. A
restart resumes from the query's checkpoint; a micro-batch that comes again, even
after the checkpoint was lost, changes nothing. No watermark is used and no row is
dropped for lateness: state is kept per session or pageview id in Parquet parts, not
in executor memory.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.measures import MONEY_T, money_ratio, rate
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming.carts import DEFAULT_BUCKET_IDS as CART_BUCKET_IDS
from shoplens.streaming.carts import AbandonedCarts
from shoplens.streaming.dedupe import DedupedTable
from shoplens.streaming.inputs import state_folder
from shoplens.streaming.merge import DEFAULT_BUCKET_IDS, SessionOutcomeMerger

KEY = "website_session_id"

# Files read per micro-batch, oldest first. The result doesn't depend on it.
FILES_PER_BATCH = 1_000

# Pageview ids per stored part of the deduplicated pageviews.
PAGEVIEW_BUCKET_IDS = 1 << 23


def _stream(spark: SparkSession, path: str, name: str, files: int) -> DataFrame:
    """A table read as a file stream with its declared schema, so many files per micro-batch.

    ``path`` may be a folder, a glob, or a single Parquet file. A file source watches
    folders, so a single file is watched through a pattern in its folder that
    matches only that file.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files)
    if path.endswith(".parquet"):
        reader = reader.option("basePath", os.path.dirname(path))
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, available_now: bool):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def quarterly_from_monthly(monthly: DataFrame) -> DataFrame:
    """Quarterly efficiency figures from the stored monthly sessions, orders and revenue."""
    return (
        monthly.groupBy("yr", ((F.col("mth") + 2) / 3).cast("int").alias("qtr"))
        .agg(
            F.sum("sessions").cast("long").alias("sessions"),
            F.sum("orders").cast("long").alias("orders"),
            F.sum("revenue").cast(MONEY_T).alias("revenue"),
        )
        .select(
            "yr", "qtr", "sessions", "orders",
            rate("orders", "sessions").alias("conversion_rate"),
            "revenue",
            money_ratio("revenue", "orders").alias("revenue_per_order"),
            money_ratio("revenue", "sessions").alias("revenue_per_session"),
        )
    )


def stream_session_outcomes(
    spark: SparkSession,
    sessions_path: str,
    orders_path: str,
    state_root: str,
    available_now: bool = True,
    bucket_ids: int = DEFAULT_BUCKET_IDS,
    files: int = FILES_PER_BATCH,
):
    """Start the streaming merge of sessions and orders into stored outcomes.

    Both streams are projected onto one shape and unioned, so one query with one
    checkpoint sees them in a single order of micro-batches. With
    ``available_now`` the call returns once everything present has been merged.
    """
    sessions = _stream(spark, sessions_path, "website_sessions", files).select(
        F.lit("s").alias("kind"),
        KEY, "created_at", "utm_source", "utm_campaign", "http_referer", "device_type",
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("decimal(12,2)").alias("price_usd"),
    )
    orders = _stream(spark, orders_path, "shop_orders", files).select(
        F.lit("o").alias("kind"),
        KEY,
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        *[F.lit(None).cast("string").alias(c) for c in ("utm_source", "utm_campaign", "http_referer", "device_type")],
        "order_id",
        "price_usd",
    )
    merger = SessionOutcomeMerger(spark, os.path.join(state_root, "state"), bucket_ids)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merger.merge(
                batch.filter(F.col("kind") == "s").drop("kind", "order_id", "price_usd"),
                batch.filter(F.col("kind") == "o").select("order_id", KEY, "price_usd"),
            )
        finally:
            batch.unpersist()

    query = _run(
        sessions.unionByName(orders).writeStream.foreachBatch(merge_batch),
        os.path.join(state_root, "checkpoint"),
        available_now,
    )
    return query, merger


def streaming_quarterly_efficiency(spark: SparkSession, sessions_path: str, orders_path: str, state_root: str) -> DataFrame:
    """Merge everything present in both streams, then return the quarterly figures."""
    state = state_folder(spark, state_root, [sessions_path, orders_path])
    _, merger = stream_session_outcomes(spark, sessions_path, orders_path, state)
    return quarterly_from_monthly(merger.monthly())


def stream_page_views(
    spark: SparkSession,
    pageviews_path: str,
    state_root: str,
    available_now: bool = True,
    bucket_ids: int = PAGEVIEW_BUCKET_IDS,
    files: int = FILES_PER_BATCH,
):
    """Start the streaming merge of pageviews into a table holding each view id once."""
    table = DedupedTable(spark, os.path.join(state_root, "state"), SCHEMAS["website_pageviews"], "website_pageview_id", bucket_ids)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.merge(batch)
        finally:
            batch.unpersist()

    query = _run(
        _stream(spark, pageviews_path, "website_pageviews", files).writeStream.foreachBatch(merge_batch),
        os.path.join(state_root, "checkpoint"),
        available_now,
    )
    return query, table


def page_views_by_month(views: DataFrame) -> DataFrame:
    """Per month and page: distinct views and distinct sessions, from unique views."""
    return views.groupBy(
        F.year("created_at").alias("yr"), F.month("created_at").alias("mth"), "pageview_url"
    ).agg(
        F.count("website_pageview_id").alias("views"),
        F.count_distinct(KEY).alias("sessions"),
    )


def streaming_page_views(spark: SparkSession, pageviews_path: str, state_root: str) -> DataFrame:
    """Merge every pageview present in the stream, then return monthly views and sessions."""
    _, table = stream_page_views(spark, pageviews_path, state_folder(spark, state_root, [pageviews_path]))
    return page_views_by_month(table.read())


def stream_abandoned_carts(
    spark: SparkSession,
    sessions_path: str,
    pageviews_path: str,
    orders_path: str,
    state_root: str,
    available_now: bool = True,
    bucket_ids: int = CART_BUCKET_IDS,
    files: int = FILES_PER_BATCH,
):
    """Start keeping the open carts current from all three tables, read as one stream.

    Each row travels in the column named after its table.
    """
    paths = {"website_sessions": sessions_path, "website_pageviews": pageviews_path, "shop_orders": orders_path}
    needed = {
        "website_sessions": [KEY, "user_id"],
        "website_pageviews": ["website_pageview_id", "created_at", KEY, "pageview_url"],
        "shop_orders": ["user_id", "created_at"],
    }
    streams = [_stream(spark, path, name, files).select(F.struct(*needed[name]).alias(name)) for name, path in paths.items()]
    carts = AbandonedCarts(spark, os.path.join(state_root, "state"), bucket_ids)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            carts.merge(*[batch.filter(F.col(name).isNotNull()).select(f"{name}.*") for name in paths])
        finally:
            batch.unpersist()

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    return _run(rows.writeStream.foreachBatch(merge_batch), os.path.join(state_root, "checkpoint"), available_now), carts


def streaming_abandoned_carts(spark: SparkSession, sessions_path: str, pageviews_path: str, orders_path: str, state_root: str) -> DataFrame:
    """Take in everything present in the three streams, then return the carts still open."""
    paths = [sessions_path, pageviews_path, orders_path]
    _, carts = stream_abandoned_carts(spark, *paths, state_folder(spark, state_root, paths))
    return carts.read()
