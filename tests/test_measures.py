"""Exact ratios: half away from zero at 4 or 6 places, NULL on a zero divisor."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoplens.functions.measures import money_ratio, rate, share


def _expected(n: Decimal, d: int, places: str):
    if d == 0:
        return None
    return (n / Decimal(d)).quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_rate_every_small_pair(spark):
    pairs = spark.range(0, 301).withColumnRenamed("id", "n").crossJoin(
        spark.range(0, 301).withColumnRenamed("id", "d")
    )
    got = {(r.n, r.d): r.r for r in pairs.select("n", "d", rate("n", "d").alias("r")).collect()}
    for (n, d), r in got.items():
        assert r == _expected(Decimal(n), d, "0.0001"), (n, d, r)


def test_money_ratio_on_cents(spark):
    cents = spark.range(0, 20001, 7).withColumnRenamed("id", "c")
    rows = cents.crossJoin(spark.range(0, 40).withColumnRenamed("id", "d")).select(
        "c", "d", money_ratio((F.col("c") / 100).cast("decimal(12,2)"), "d").alias("r")
    )
    for row in rows.collect():
        assert row.r == _expected(Decimal(row.c) / 100, row.d, "0.000001"), tuple(row)


def test_share_signs_and_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("-1.00"), Decimal("3.00")), (Decimal("2.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00"))],
        "m decimal(12,2), r decimal(12,2)",
    )
    got = [row.s for row in df.select(share("m", "r").alias("s")).collect()]
    assert got == [Decimal("-0.333333"), Decimal("0.666667"), None]
