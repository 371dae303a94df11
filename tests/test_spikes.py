"""The most unusual run of days against a search of all runs. The numbers are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.operators.spikes import TIE, highest_run, unusual_runs


def likelihood(k: int, n: int) -> float:
    return sum(x * math.log(x / n) for x in (k, n - k) if x)


def best_of_all(days, sizes, hits):
    n_all, k_all, found = sum(sizes), sum(hits), []
    for a in range(len(days)):
        for b in range(a, len(days)):
            n, k = sum(sizes[a : b + 1]), sum(hits[a : b + 1])
            if n < n_all and k * (n_all - n) > (k_all - k) * n:
                found.append((likelihood(k, n) + likelihood(k_all - k, n_all - n) - likelihood(k_all, n_all), a, b))
    tied = [run for run in found if run[0] >= max(found)[0] - TIE]
    return min(tied, key=lambda run: (days[run[2]] - days[run[1]], run[1]), default=None)


def test_equals_search_of_all_runs():
    draw = np.random.default_rng(5)
    for _ in range(200):
        count = int(draw.integers(1, 12))
        days = np.sort(draw.choice(30, count, replace=False))
        sizes = draw.integers(1, 4, count)  # small counts, so that many runs tie
        hits = draw.binomial(sizes, 0.3)
        want, got = best_of_all(days.tolist(), sizes.tolist(), hits.tolist()), highest_run(days, sizes, hits)
        assert (got is None) == (want is None)
        if want:
            assert got[:2] == want[1:] and got[2] == pytest.approx(want[0])


def test_groups_without_a_higher_share_have_no_row(spark):
    days = [("bad", d, 100, 30 if 40 <= d < 47 else 3) for d in range(90)] + [("even", d, 10, 1) for d in range(50)] + [("once", 1, 5, 5)]
    rows = unusual_runs(spark.createDataFrame(days, "batch string, day int, n long, k long"), "batch", "day", "n", "k").collect()
    assert [tuple(r)[:7] for r in rows] == [("bad", 40, 46, 700, 210, 8300, 249)]
