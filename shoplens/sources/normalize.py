"""Sessions and pageviews with their tags and paths in one spelling.

Reports compare text exactly, so ``GSearch`` or ``/products/?ref=mail`` fall out of them. The same
reports can run over these tables instead, and the summary says how many rows that brings back.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.pages import distinct_views
from shoplens.sources.catalog import open_database, point_table, save_table
from shoplens.sources.tables import SCHEMAS, shop_tables, table_path

TAGS = ("utm_source", "utm_campaign", "device_type")
PATH = "pageview_url"


def plain_tag(tag: str) -> Column:
    """A to Z in lower case, without spaces around it; other characters keep their form."""
    return F.trim(F.translate(tag, string.ascii_uppercase, string.ascii_lowercase))


def plain_path(path: str) -> Column:
    """The page without its query string and trailing slashes; the home folder stays ``/``."""
    page = F.substring_index(F.translate(path, string.ascii_uppercase, string.ascii_lowercase), "?", 1)
    bare = F.rtrim(F.trim(page), F.lit("/ "))
    return F.when(bare == "", "/").otherwise(bare)


def _spellings(rows: DataFrame, plain: dict[str, Column]) -> DataFrame:
    """Rows per column and normalised value, and how many of them were spelled otherwise."""
    values = [F.struct(F.lit(c).alias("column_name"), x.alias("value"), (x != F.col(c)).alias("changed")) for c, x in plain.items()]
    return (
        rows.select(F.inline(F.array(*values)))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("changed").alias("changed_rows"))
    )


def publish_normalized(spark: SparkSession, data_dir: str, database: str = "storefront_normalized") -> DataFrame:
    """Write both tables to a database, beside the folder's other tables as they are.

    Any report runs over the result by the database's name. Returns one row per column and value.
    """
    t = shop_tables(spark, data_dir)
    tags, paths = {c: plain_tag(c) for c in TAGS}, {PATH: plain_path(PATH)}
    open_database(spark, database)
    save_table(t.sessions.withColumns(tags), database, "website_sessions")
    save_table(t.pageviews.withColumns(paths), database, "website_pageviews")
    for name in set(SCHEMAS) - {"website_sessions", "website_pageviews"}:
        point_table(spark, SCHEMAS[name], database, name, table_path(data_dir, name))
    return _spellings(t.sessions, tags).unionByName(_spellings(distinct_views(t.pageviews.select("website_pageview_id", PATH)), paths))
