"""Tables that several steps read, written once in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir

# What separates words: the ASCII white space. Everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the folder that all executors share."""
    return f"{shared_dir(spark).rstrip('/')}/shoplens-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet and read back.

    Later steps then start from files that outlive any executor, and the planner knows
    their size when it chooses a join. The files stay; clear the shared folder between runs.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_count(text: Column) -> Column:
    """Words in the text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """The rows numbered from 0 in the given order, in the further column ``number``.

    Ranges of rows are numbered side by side and shifted by what lies before them, so no task
    sees all rows. Rows that tie are numbered in any order, which the stored table then keeps.
    """
    part = free_name(df, "part")
    ranged = stored(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    # One row per range.
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shift = ranged.groupBy(part).agg(F.count("*").alias("n")).select(part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    own = F.row_number().over(Window.partitionBy(part).orderBy(*order)) - 1
    return stored(ranged.withColumn("own", own).join(shift, part).select(*df.columns, (F.col("own") + F.col("shift")).alias("number")), "numbered")
