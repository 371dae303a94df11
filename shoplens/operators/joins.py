"""Join helpers for the big clickstream tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def keep_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in keys (a semi join).

    Spark picks the join by the sizes it measures while the query runs.
    """
    return rows.join(keys.select(key), key, "left_semi")


def single_value(one_row: DataFrame, col: str | None = None) -> Column:
    """A column of a one-row DataFrame (a global aggregate) as a scalar subquery.

    Spark computes it once and uses it as a literal in the plan, where it can even
    be pushed into a Parquet scan; no join is made. NULL when the aggregate is NULL.
    """
    source = one_row if col is None else one_row.select(col)
    return source.scalar()
