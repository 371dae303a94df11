"""Neighbours in time: the next row of the same group, and the latest fact before a row.

One group can hold a large share of all rows, such as a crawler's session. Rows are therefore
ordered within pieces of a group, each a stretch of ids or of time, and what lies across the edge
of a piece is filled in from one row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_groups(rows: DataFrame, group: str, length: int) -> DataFrame:
    """The groups with more than ``length`` rows.

    There can be only one for so many rows of the table: with a large ``length`` they fit in a broadcast.
    """
    return rows.groupBy(group).count().filter(F.col("count") > length).select(group)


def with_next(rows: DataFrame, group: str, order: str, value: str, span: int | None = None) -> DataFrame:
    """``group``, ``value`` and ``next``, the value of the group's next row by ``order``; NULL on its last.

    ``order`` is a whole number; rows of a group that repeat it count once. A piece holds the rows
    of ``span`` consecutive numbers. Without ``span`` groups stay whole: all rows of a group are then in
    one partition, also of the result, so that it can be grouped further without a shuffle.
    """
    if span is None:
        whole = rows.select(group, order, value).repartition(group).dropDuplicates([group, order])
        return whole.select(group, value, F.lead(value).over(Window.partitionBy(group).orderBy(order)).alias("next"))
    pieces = (
        rows.select(group, order, value, F.floor(F.col(order) / span).alias("piece"))
        .repartition(group, "piece")
        .dropDuplicates([group, "piece", order])
    )
    own = Window.partitionBy(group, "piece").orderBy(order)
    ordered = pieces.select(
        group, "piece", value,
        F.lead(value).over(own).alias("next"),
        F.lead(F.lit(True), 1, False).over(own).alias("followed"),
        F.first(value).over(own).alias("opens"),
    )
    later = Window.partitionBy(group).orderBy("piece")
    edges = ordered.filter("not followed").select(group, value, F.lead("opens").over(later).alias("next"))
    return ordered.filter("followed").select(group, value, "next").unionByName(edges)


def hour_number(time: str | Column) -> Column:
    """The hours since 1970 at a time without zone."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def with_visits_before(rows: DataFrame, facts: DataFrame, group: str, time: str) -> DataFrame:
    """The rows with ``earliest`` and ``latest``, their group's facts up to and including their time.

    ``facts`` has the group and ``fact``, a struct that begins with the fact's time. Facts are
    ordered by the whole struct, so ties go by its further fields. Both are NULL where no fact
    is early enough. A piece is one hour.
    """
    at = F.col("fact").getField(facts.schema["fact"].dataType.names[0])
    row = F.struct(*[F.col(c) for c in rows.columns if c != group]).alias("row")
    both = facts.select(group, at.alias("at"), "fact", F.lit(None).cast(rows.select(row).schema["row"].dataType).alias("row")).unionByName(
        rows.select(group, F.col(time).alias("at"), F.lit(None).cast(facts.schema["fact"].dataType).alias("fact"), row)
    ).withColumn("piece", hour_number("at"))

    # A fact at the time of a row comes before it.
    own = Window.partitionBy(group, "piece").orderBy("at", F.col("row").isNotNull(), "fact")
    ordered = both.withColumn("latest", F.last("fact", ignorenulls=True).over(own)).filter(F.col("row").isNotNull())
    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        both.groupBy(group, "piece")
        .agg(F.min("fact").alias("first"), F.max("fact").alias("last"))
        .select(
            group, "piece",
            F.max("last").over(earlier).alias("before"),
            F.min("first").over(Window.partitionBy(group)).alias("earliest"),
        )
    )
    latest = F.coalesce("latest", "before")
    return ordered.join(edges, [group, "piece"], "left").select(
        group, "row.*", F.when(latest.isNotNull(), F.col("earliest")).alias("earliest"), latest.alias("latest")
    )


def first_that_holds(cases: dict[str, Column], otherwise: str) -> Column:
    """The name of the first condition that holds."""
    return F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in cases.items()], F.lit(otherwise))
