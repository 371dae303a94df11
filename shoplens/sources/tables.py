"""The shop's raw tables: declared schemas and validating readers for folders and databases.

Every table is read with its declared column names and types. A missing column or
a column of another type fails the read instead of being cast or filled with NULL,
so a changed upstream export is caught before any report is computed. Reads are
lazy: only the Parquet footers are touched until a report runs, and Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("is_repeat_session", T.IntegerType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]
)

PAGEVIEWS = T.StructType(
    [
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("primary_product_id", T.IntegerType()),
        T.StructField("items_purchased", T.IntegerType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
        T.StructField("cogs_usd", T.DecimalType(12, 2)),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("is_primary_item", T.IntegerType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
        T.StructField("cogs_usd", T.DecimalType(12, 2)),
    ]
)

REFUNDS = T.StructType(
    [
        T.StructField("order_item_refund_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("refund_amount_usd", T.DecimalType(12, 2)),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
    ]
)

# Stored table name -> declared schema. The first column of each is its key.
SCHEMAS: dict[str, T.StructType] = {
    "website_sessions": SESSIONS,
    "website_pageviews": PAGEVIEWS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_refunds": REFUNDS,
    "products": PRODUCTS,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def declared_columns(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of a table, failing if one is missing or of another type."""
    declared = SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table, failing on a schema that differs from the declared one."""
    return declared_columns(spark.read.parquet(path), name)


class ShopTables:
    """The shop's tables as lazy DataFrames.

    A table is opened when it is first used, so a report needs only the tables it reads.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = open_table
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def with_tables(self, **tables: DataFrame) -> ShopTables:
        """The same tables, but for those given by their stored names."""
        return ShopTables(self.spark, lambda name: declared_columns(tables[name], name) if name in tables else self.table(name))

    @property
    def sessions(self) -> DataFrame:
        return self.table("website_sessions")

    @property
    def pageviews(self) -> DataFrame:
        return self.table("website_pageviews")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def refunds(self) -> DataFrame:
        return self.table("order_item_refunds")

    @property
    def products(self) -> DataFrame:
        return self.table("products")


def catalog_tables(spark: SparkSession, database: str) -> ShopTables:
    """The tables of a catalog database, which may be partitioned or of any format."""
    return ShopTables(spark, lambda name: declared_columns(spark.table(f"{database}.{name}"), name))


def shop_tables(spark: SparkSession, source: str) -> ShopTables:
    """The tables stored as ``<source>/<table>.parquet``, or those of the catalog database ``source``."""
    if "/" not in source and spark.catalog.databaseExists(source):
        return catalog_tables(spark, source)
    return ShopTables(spark, lambda name: read_table(spark, table_path(source, name), name))
