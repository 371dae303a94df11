"""Load the raw shop tables into clean, keyed tables.

Each table is read with its declared schema (a mismatch fails the run). Rows that
are exact copies of another row collapse to one. Of the remaining rows, those whose
key (the first column) is NULL, or whose key appears on more than one distinct row,
go to a quarantine table with the reason; the rest are written as the clean table,
whose keys are then unique and never NULL. Values are kept exactly as read.

The values of a raw table are read once. Copies are collapsed in two steps, first among
rows that were read together, so a row delivered many times is counted by many tasks.
Conflicting keys are found by counting the distinct rows of each key in a window.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.catalog import save_table
from shoplens.sources.tables import read_table, table_path

# Refunds are keyed in by hand and can lack their item; the reports read them as they are.
LOADED_TABLES = ("website_sessions", "website_pageviews", "shop_orders", "order_items", "products")

LOAD_SUMMARY = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_repeated", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


# Raw rows that one task compares, about.
TASK_ROWS = 250_000


def tag_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row of a raw table once, with ``copies`` (times read) and ``reason``.

    The first column is the key. ``reason`` is NULL for a clean row, ``null key`` or
    ``conflicting key`` for a quarantined one.
    """
    key = raw.columns[0]
    no_key = F.col(key).isNull()
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // TASK_ROWS + 1)
    # Rows without a key are spread by their other values, as there may be many.
    same_key = [key, "_spread"]
    dealt = raw.withColumns({"_spread": F.when(no_key, F.xxhash64(*raw.columns)), "_read_in": F.spark_partition_id()})
    counted = dealt.repartition(tasks, *same_key, "_read_in").groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("copies"))
    distinct = counted.repartition(tasks, *same_key).groupBy(*raw.columns, "_spread").agg(F.sum("copies").alias("copies"))
    conflicting = F.count(F.lit(1)).over(Window.partitionBy(*same_key)) > 1
    reason = F.when(no_key, "null key").when(conflicting, "conflicting key")
    return distinct.withColumn("reason", reason).drop("_spread")


def _clean(tagged: DataFrame, cols: list[str]) -> DataFrame:
    return tagged.filter(F.col("reason").isNull()).select(*cols)


def _quarantined(tagged: DataFrame, cols: list[str]) -> DataFrame:
    return tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")


# Tables loaded at the same time; each load is its own chain of Spark jobs.
PARALLEL_TABLES = 3


def load_table(spark: SparkSession, data_dir: str, database: str, name: str) -> tuple:
    """Load one table into ``database``; returns its summary row.

    The tagged distinct rows are kept on executors (memory, then disk) while both
    tables are written and counted, so the raw table is read and shuffled once; a
    lost block is recomputed from the raw table.
    """
    raw = read_table(spark, table_path(data_dir, name), name)
    tagged = tag_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        save_table(_quarantined(tagged, raw.columns), database, f"{name}_quarantine")
        save_table(_clean(tagged, raw.columns), database, name)
        totals = tagged.agg(
            F.sum("copies").alias("read"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
            F.count_if(F.col("reason").isNull()).alias("loaded"),
        ).first()
    finally:
        tagged.unpersist()
    rows_read = totals["read"] or 0
    return (
        name, rows_read, rows_read - totals["loaded"] - totals["quarantined"],
        totals["quarantined"], totals["loaded"],
    )


def load_tables(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Load the shop tables into ``database`` as ``<table>`` and ``<table>_quarantine``.

    Returns one row per table with rows read, repeated, quarantined and loaded. The
    tables are independent and load concurrently.
    """
    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        summary = list(pool.map(lambda name: load_table(spark, data_dir, database, name), LOADED_TABLES))
    return spark.createDataFrame(summary, LOAD_SUMMARY)
