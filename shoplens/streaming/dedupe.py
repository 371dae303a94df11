"""A stored table that keeps one row per key, merged batch by batch.

Rows lie in plain Parquet folders by key range. Merging a batch reads only the keys of the ranges it
falls in and appends the rows whose key isn't stored yet; nothing stored is written again. So a
replayed batch changes nothing, also one that was cut off half way, and a copy that arrives much
later than the first is still dropped. No state grows in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
PART = "part"

# Rows that one task compares with what is stored, about.
TASK_ROWS = 250_000
# Rows of a range that go to a task together, at most about. Small parts spread evenly over the tasks.
PART_ROWS = 30_000


def id_range(key: str, ids: int) -> Column:
    """The range of so many consecutive ids that a key lies in."""
    return F.floor(F.col(key) / F.lit(ids)).cast("long")


def not_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows whose key isn't stored yet, once each; both sides have the range of their key.

    The more rows there are, the more tasks share them, so that none holds more than its part. Tasks
    get whole ranges, or large parts of them, as each writes a file for every range that it has.
    """
    ranges = rows.select(BUCKET).unionAll(stored.select(BUCKET)).groupBy(BUCKET).count()
    total, largest = ranges.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, total // TASK_ROWS + 1)
    part = F.pmod(F.xxhash64(key), F.lit(largest // PART_ROWS + 1))
    new, known = [df.withColumn(PART, part).repartition(tasks, BUCKET, PART) for df in (rows, stored.select(BUCKET, key))]
    together = [BUCKET, PART, key]
    return new.dropDuplicates(together).join(known, together, "left_anti").drop(PART)


class GrowingTable:
    """Rows of ``schema`` under ``path``, in folders by the columns ``by``; rows are only ever added."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: list[str]):
        self.path, self.by, self.columns = path, by, schema.fieldNames()
        self.schema = T.StructType([*schema.fields, *(T.StructField(c, T.LongType() if c == BUCKET else T.StringType()) for c in by)])
        self.spark = spark
        spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy(*by).parquet(path)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("append").partitionBy(*self.by).parquet(self.path)


class DedupedTable:
    """Rows stored once per ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, bucket_ids: int):
        self.table, self.key, self.bucket_ids = GrowingTable(spark, path, schema, [BUCKET]), key, bucket_ids

    def merge(self, rows: DataFrame) -> None:
        """Add the rows whose key isn't stored yet, once each. Rows without a key are left out."""
        new = rows.filter(F.col(self.key).isNotNull()).withColumn(BUCKET, id_range(self.key, self.bucket_ids))
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        self.table.add(not_stored(new, self.table.rows().filter(F.col(BUCKET).isin(touched)), self.key))

    def read(self) -> DataFrame:
        return self.table.rows().select(*self.table.columns)
