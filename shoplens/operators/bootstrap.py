"""Bootstrap intervals for the difference of two means, in one pass over the data.

In a Poisson bootstrap every row counts a random number of times, Poisson distributed with mean 1.
Rows that are alike add up: together they count as often as a Poisson variable whose mean is their
number. So the rows are first counted by what they are, and only those counts are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4_000


def _resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of either side's rows in every resample; resample 0 is the data itself."""
    sums = np.zeros((RESAMPLES + 1, 4), np.int64)
    for batch in batches:
        for old, new, value, rows in zip(*(batch.column(c).to_pylist() for c in ("old", "new", "value", "rows"))):
            # The same kind of row is drawn alike in every run, wherever it is processed.
            draw = np.random.Generator(np.random.PCG64([abs(value), value < 0, old, new]))
            times = np.append(rows, draw.poisson(rows, RESAMPLES))
            sums += times[:, None] * np.array([old, old * value, new, new * value])
    columns = [np.arange(RESAMPLES + 1), *sums.T]
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["resample", "old_n", "old_sum", "new_n", "new_sum"])


def mean_difference(rows: DataFrame, old: str, new: str, cents: str, share: float = 0.95) -> DataFrame:
    """One row: ``lift``, the mean of the new side minus that of the old, ``lift_low`` and ``lift_high``.

    ``rows`` has flags of 0 or 1 for the two sides, which may both hold, and a whole number of
    cents. The interval covers ``share`` of all resamples that leave both sides with rows. All
    three are NULL if a side has no rows.
    """
    kinds = rows.groupBy(F.col(old).cast("long").alias("old"), F.col(new).cast("long").alias("new"), F.col(cents).cast("long").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    sums = ("old_n", "old_sum", "new_n", "new_sum")
    totals = kinds.mapInArrow(_resampled, "resample long, " + ", ".join(f"{c} long" for c in sums)).groupBy("resample").agg(*[F.sum(c).alias(c) for c in sums])
    lift = (F.col("new_sum") / F.col("new_n") - F.col("old_sum") / F.col("old_n")) / 100
    lifts = totals.filter("old_n > 0 and new_n > 0").select("resample", lift.alias("lift"))
    drawn = F.when(F.col("resample") > 0, F.col("lift"))
    return lifts.agg(
        F.max(F.when(F.col("resample") == 0, F.col("lift"))).alias("lift"),
        F.percentile(drawn, F.lit((1 - share) / 2)).alias("lift_low"),
        F.percentile(drawn, F.lit((1 + share) / 2)).alias("lift_high"),
    )
