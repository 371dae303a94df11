"""The stretch of days whose share of hits stands out most from all other days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Scores this close are equal.
TIE = 1e-6


def _log_likelihood(hits, sizes):
    """Of so many hits at their own rate; 0 where there is no doubt or nothing at all."""
    sizes = np.maximum(sizes, 1)
    return sum(x * np.log(np.where(x > 0, x / sizes, 1)) for x in (hits, sizes - hits))


def highest_run(days: np.ndarray, sizes: np.ndarray, hits: np.ndarray) -> tuple[int, int, float] | None:
    """First and last index and score of the run whose higher share is least likely to be chance.

    ``days`` rise, and their sizes are above 0. The score is what the likelihood gains from a rate of
    its own for the run. Ties go to the shortest run, then to the earliest. None if no run has a
    higher share than the days outside it.
    """
    n_before, k_before = (np.append(0, np.cumsum(x)).astype(float) for x in (sizes, hits))
    all_n, all_k = n_before[-1], k_before[-1]

    def scores(start: int) -> np.ndarray:
        n, k = n_before[start + 1 :] - n_before[start], k_before[start + 1 :] - k_before[start]
        gain = _log_likelihood(k, n) + _log_likelihood(all_k - k, all_n - n) - _log_likelihood(all_k, all_n)
        return np.where((n < all_n) & (k * (all_n - n) > (all_k - k) * n), gain, -np.inf)

    by_start = np.array([scores(start).max() for start in range(len(days))])
    least = by_start.max() - TIE
    if least == -np.inf:
        return None
    tied = [(start, start + int(np.argmax(scores(start) >= least))) for start in np.flatnonzero(by_start >= least).tolist()]
    start, end = min(tied, key=lambda run: (days[run[1]] - days[run[0]], run[0]))
    return start, end, float(scores(start)[end - start])


def unusual_runs(series: DataFrame, group: str, day: str, size: str, hits: str) -> DataFrame:
    """Each group's :func:`highest_run`: ``group``, ``from_<day>``, ``to_<day>``, ``size`` and ``hits``
    within the run, ``other_<size>`` and ``other_<hits>`` outside it, and ``score``.

    ``series`` has one row per group and day, a whole number, with counts. A group's days are
    compared in one task, so its rows grow with the calendar and not with sales.
    """

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(day, ignore_index=True)
        run = highest_run(*(rows[c].to_numpy() for c in (day, size, hits)))
        if run is None:
            return pd.DataFrame(columns=names)
        start, end, score = run
        inside = rows[start : end + 1]
        n, k = inside[size].sum(), inside[hits].sum()
        found = (rows[group][0], rows[day][start], rows[day][end], n, k, rows[size].sum() - n, rows[hits].sum() - k, score)
        return pd.DataFrame([found], columns=names)

    names = [group, f"from_{day}", f"to_{day}", size, hits, f"other_{size}", f"other_{hits}", "score"]
    kinds = [series.schema[group].dataType.simpleString(), "int", "int", *["long"] * 4, "double"]
    return series.groupBy(group).applyInPandas(searched, ", ".join(map(" ".join, zip(names, kinds))))
