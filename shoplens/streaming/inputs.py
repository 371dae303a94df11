"""Where a job keeps what it has read so far, and when it has to start afresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.streaming.dedupe import GrowingTable

FILES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("length", T.LongType()), T.StructField("modified", T.StringType()), T.StructField("seen_at", T.TimestampType())]
)


def _present(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Path, size and time of all files; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", F.col("modificationTime").cast("string").alias("modified"))


def state_folder(spark: SparkSession, root: str, paths: list[str]) -> str:
    """The folder under ``root`` with the state of a job that reads these growing inputs.

    New files continue the state. If a file that was read before is gone or has changed, what was
    computed from it no longer holds, and the job starts with a new folder; the old one stays.
    """
    log = GrowingTable(spark, f"{root}/files", FILES, ["state"])
    present = _present(spark, paths)
    last = log.rows().agg(F.max_by("state", "seen_at")).first()[0]
    known = log.rows().filter(F.col("state") == last).select("path", "length", "modified")
    file = ["path", "length", "modified"]
    state = last if last and known.join(present, file, "left_anti").isEmpty() else f"s{uuid.uuid4().hex}"
    new = present.join(known, file, "left_anti") if state == last else present
    log.add(new.withColumns({"seen_at": F.current_timestamp(), "state": F.lit(state)}).coalesce(1))
    return f"{root}/{state}"
