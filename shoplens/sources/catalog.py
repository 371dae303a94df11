"""Publishing the shop's tables in a catalog database, in folders by month.

A report over a few months then reads those folders only.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.measures import ts
from shoplens.session import shared_dir
from shoplens.sources.tables import SCHEMAS, ShopTables, catalog_tables, read_table, table_path

# The columns that a published table has beside its own. Products are a short list and stay whole.
MONTH = ("created_yr", "created_mth")
UNPARTITIONED = ("products",)


def open_database(spark: SparkSession, database: str) -> str:
    """Create the database if it is missing, in the shared folder; returns where it keeps its tables."""
    if not database.isidentifier():
        raise ValueError(f"not a database name: {database!r}")
    home = f"{shared_dir(spark).rstrip('/')}/shoplens/databases/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{home}'")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def point_table(spark: SparkSession, schema: T.StructType, database: str, name: str, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Let ``database.name`` stand for the Parquet files under ``path``, whatever it stood for before."""
    table = f"{database}.{name}"
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} was made by someone else; dropping it would delete its rows")
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def save_table(rows: DataFrame, database: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the rows as ``database.name`` in place of its former contents; returns them as read back.

    Each call writes a new folder, and the table moves there once that is complete: a write that
    fails half way changes nothing, and a query that still reads the old files can finish. Old
    folders are left for the database's owner to clear.
    """
    path = f"{open_database(rows.sparkSession, database)}/{name}/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return point_table(rows.sparkSession, rows.schema, database, name, path, partition_by)


def publish_table(table: DataFrame, database: str, name: str) -> DataFrame:
    """Publish all rows of one of the shop's tables.

    Rows are brought together by month first, in as many files as a month needs, so a month
    that holds most rows is spread over many tasks and a small one doesn't end in many files.
    """
    if name in UNPARTITIONED:
        return save_table(table, database, name)
    by_month = dict(zip(MONTH, (F.year("created_at"), F.month("created_at"))))
    return save_table(table.withColumns(by_month).hint("rebalance", *MONTH), database, name, MONTH)


def _contents(table: DataFrame, name: str) -> DataFrame:
    at = F.col("created_at")
    return table.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.year(at) * 12 + F.month(at)).alias("months"),
        F.min(at).alias("first_created_at"),
        F.max(at).alias("last_created_at"),
    )


def publish_shop(spark: SparkSession, data_dir: str, database: str = "storefront") -> DataFrame:
    """Publish the tables of a folder; returns one row per table, as read back from the database."""
    tables = {name: publish_table(read_table(spark, table_path(data_dir, name), name), database, name) for name in SCHEMAS}
    return reduce(DataFrame.unionAll, [_contents(table, name) for name, table in tables.items()])


def _months_from(text: str) -> Column:
    """The number of the month of a date, counted as the folders are."""
    return F.year(ts(text)) * 12 + F.month(ts(text))


def published_between(spark: SparkSession, database: str, start: str, end: str) -> ShopTables:
    """The published tables' rows from ``start`` up to, not including, ``end``.

    Folders of other months aren't read. Products are all there.
    """
    month = F.col(MONTH[0]) * 12 + F.col(MONTH[1])
    whole = catalog_tables(spark, database)

    def rows(name: str) -> DataFrame:
        if name in UNPARTITIONED:
            return whole.table(name)
        inside = month.between(_months_from(start), _months_from(end)) & (F.col("created_at") >= ts(start)) & (F.col("created_at") < ts(end))
        return spark.table(f"{database}.{name}").filter(inside).select(*SCHEMAS[name].fieldNames())

    return ShopTables(spark, rows)
