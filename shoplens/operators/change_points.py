"""When a share changed for good: the division of a series into periods of one rate each."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PER_PERIOD = 3  # what a further period costs, times the logarithm of the series' length


def best_periods(sizes: np.ndarray, hits: np.ndarray) -> list[int]:
    """Where each period begins, in the division with the least cost.

    A period costs its penalty and -2 times the log likelihood of its hits at its own rate.
    """
    penalty = PER_PERIOD * math.log(len(sizes))
    n_before, k_before = (np.append(0, np.cumsum(x)).astype(float) for x in (sizes, hits))
    best, origin = np.zeros(len(sizes) + 1), np.zeros(len(sizes) + 1, int)
    for end in range(1, len(sizes) + 1):
        n, k = n_before[end] - n_before[:end], k_before[end] - k_before[:end]
        likelihood = sum(x * np.log(np.where(x > 0, x / n, 1)) for x in (k, n - k))
        cost = best[:end] + penalty - 2 * likelihood
        origin[end] = cost.argmin()
        best[end] = cost[origin[end]]
    starts, end = [], len(sizes)
    while end:
        end = int(origin[end])
        starts.append(end)
    return starts[::-1]


def steady_periods(series: DataFrame, group: str, time: str, size: str, hits: str) -> DataFrame:
    """Each group's periods: ``group``, ``from_<time>``, ``to_<time>``, and the sums of ``size`` and ``hits``.

    ``series`` has one row per group and time, such as a week; the sizes are above 0. A whole
    series is divided in one task, so the rows should be counts by then, not events.
    """

    def divided(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(time, ignore_index=True)
        starts = best_periods(rows[size].to_numpy(), rows[hits].to_numpy())
        ends = [*starts[1:], len(rows)]
        return pd.DataFrame({
            group: rows[group][starts].to_numpy(),
            f"from_{time}": rows[time][starts].to_numpy(),
            f"to_{time}": rows[time][[x - 1 for x in ends]].to_numpy(),
            size: [rows[size][a:b].sum() for a, b in zip(starts, ends)],
            hits: [rows[hits][a:b].sum() for a, b in zip(starts, ends)],
        })

    kinds = {f.name: f.dataType.simpleString() for f in series.schema}
    schema = f"{group} {kinds[group]}, from_{time} {kinds[time]}, to_{time} {kinds[time]}, {size} long, {hits} long"
    return series.groupBy(group).applyInPandas(divided, schema)
