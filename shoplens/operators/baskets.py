"""Products that end up in the same baskets, as rules from some products to one more."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import RATE_T, rate

# Products of two counts of up to 10^12 rows.
PAIRS_T = "decimal(24,0)"


def _named(items: Column) -> Column:
    return F.array_join(F.array_sort(items).cast("array<string>"), ",")


def association_rules(baskets: DataFrame, items: str, min_support: Decimal) -> DataFrame:
    """Rules whose products, both sides together, are in at least ``min_support`` of all baskets.

    ``antecedent`` (ids joined by commas, in numeric order), ``consequent``, ``buyers`` (baskets
    with both sides), ``support``, ``confidence`` and ``lift``. Baskets hold distinct ids.
    """
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame(
            [], f"antecedent string, consequent int, buyers long, support {RATE_T}, confidence {RATE_T}, lift {RATE_T}"
        )
    # The miner's own bound is a rounded number; a little below it nothing is lost.
    mined = FPGrowth(itemsCol=items, minSupport=float(min_support) * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = mined.filter(F.col("freq") >= F.lit(min_support * total)).select(F.col("items").alias("own"), "freq").checkpoint()
    named = sets.select(_named(F.col("own")).alias("name"), "freq")
    rules = sets.filter(F.size("own") > 1).select("own", "freq", F.explode("own").alias("consequent"))
    of_antecedent = named.select(F.col("name").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    of_consequent = named.select(F.col("name").alias("one"), F.col("freq").alias("with_consequent"))
    # All subsets of a frequent set are frequent, so each side is found.
    counted = (
        rules.withColumn("antecedent", _named(F.array_remove("own", F.col("consequent"))))
        .join(of_antecedent, "antecedent")
        .join(of_consequent, F.col("consequent").cast("string") == F.col("one"))
    )
    pairs = lambda a, b: (a.cast("decimal(20,0)") * b.cast("decimal(20,0)")).cast(PAIRS_T)
    lift = F.try_divide(pairs(F.col("freq"), F.lit(total)), pairs(F.col("with_antecedent"), F.col("with_consequent")))
    return counted.select(
        "antecedent", "consequent", F.col("freq").alias("buyers"),
        rate("freq", F.lit(total)).alias("support"),
        rate("freq", "with_antecedent").alias("confidence"),
        lift.cast(RATE_T).alias("lift"),
    )
