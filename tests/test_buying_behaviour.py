"""Change points, lift intervals, ordered funnels and basket rules against brute force. Rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from oracle import duck

from shoplens import jobs
from shoplens.operators import bootstrap, paths
from shoplens.operators.baskets import association_rules
from shoplens.operators.change_points import best_periods, steady_periods
from shoplens.operators.paths import steps_in_order

PAGES = [["/products"], ["/a", "/b"], ["/cart"]]


def period_cost(sizes, hits, penalty: float) -> float:
    n, k = sum(sizes), sum(hits)
    return penalty - 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)


def test_periods_have_the_least_cost():
    draw = np.random.default_rng(4)
    for _ in range(30):
        sizes = draw.integers(1, 40, 9)
        hits = draw.binomial(sizes, np.repeat(draw.random(3), 3))
        penalty = 3 * math.log(9)
        cost = lambda cuts: sum(period_cost(sizes[a:b], hits[a:b], penalty) for a, b in zip(cuts, [*cuts[1:], 9]))
        every = ([0, *cuts] for size in range(9) for cuts in itertools.combinations(range(1, 9), size))
        assert cost(best_periods(sizes, hits)) == pytest.approx(min(map(cost, every)), abs=1e-6)


def test_planted_change_is_found(spark):
    start = dt.date(2014, 1, 6)
    weeks = [(c, start + dt.timedelta(weeks=w), 1000, 50 if c == "flat" or w < 30 else 80) for c in ("flat", "rising") for w in range(60)]
    found = steady_periods(spark.createDataFrame(weeks, "channel string, week date, n int, k int"), "channel", "week", "n", "k").collect()
    assert sorted((r[0], r[1], r["n"], r["k"]) for r in found) == [
        ("flat", start, 60000, 3000), ("rising", start, 30000, 1500), ("rising", start + dt.timedelta(weeks=30), 30000, 2400)
    ]


def test_periods_hold_all_sessions(spark, mid_dir):
    sums = Counter()
    for r in jobs.conversion_change_points(spark, mid_dir).collect():
        sums[r["channel"]] += r["sessions"]
    flags = jobs.session_channels(spark, mid_dir)
    assert sums == {c: flags.filter(c).count() for c in flags.columns[1:]}


def test_lift_interval(spark):
    draw = random.Random(3)
    rows = [(int(i % 3 != 0), int(i % 3 != 1), draw.choice([0] * 8 + [5000, 6000])) for i in range(900)]
    df = spark.createDataFrame(rows, "old int, new int, cents int")
    low = bootstrap.mean_difference(df.repartition(5), "old", "new", "cents").first()
    assert low == bootstrap.mean_difference(df.orderBy("cents").coalesce(1), "old", "new", "cents").first()
    old, new, cents = np.array(rows).T
    times = np.random.default_rng(1).poisson(1, (20_000, len(rows)))
    lifts = ((times * new) @ cents / (times @ new) - (times * old) @ cents / (times @ old)) / 100
    assert low["lift"] == pytest.approx((cents[new == 1].mean() - cents[old == 1].mean()) / 100)
    assert np.quantile(lifts, 0.01) <= low["lift_low"] <= np.quantile(lifts, 0.04)
    assert np.quantile(lifts, 0.96) <= low["lift_high"] <= np.quantile(lifts, 0.99)
    assert tuple(bootstrap.mean_difference(df.filter("new = 0"), "old", "new", "cents").first()) == (None, None, None)


def in_order(views: list[tuple]) -> list[float]:
    """Seconds between the steps that one session reaches."""
    views = sorted(set(views))
    at, out = views[0], []
    for pages in PAGES:
        later = [v for v in views if v > at and v[2] in pages]
        if not later:
            break
        out.append((later[0][0] - at[0]).total_seconds())
        at = later[0]
    return out


def test_steps_count_in_order_only(spark):
    draw = random.Random(8)
    urls = ["/products", "/a", "/b", "/cart", "/home"]
    rows = []
    for session, views, hours in [(1, 400, 50), *((s, draw.randint(1, 9), draw.choice([1, 3])) for s in range(2, 150))]:
        rows += [(session, dt.datetime(2014, 1, 1) + dt.timedelta(seconds=draw.randrange(0, 3600 * hours, 60)), draw.randrange(10**9), draw.choice(urls)) for _ in range(views)]
    rows += rows[:50] + [(None, dt.datetime(2014, 1, 1), 5, "/cart")]
    df = spark.createDataFrame(rows, "website_session_id long, created_at timestamp_ntz, website_pageview_id long, pageview_url string")
    found = {r[0]: r[1] for r in steps_in_order(df.repartition(6), PAGES).collect()}
    assert found == {s: in_order([r[1:] for r in rows if r[0] == s]) for s in range(1, 150)}


def test_more_views_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(paths, "TASK_ROWS", 10)
    views = spark.range(1000).selectExpr("id as website_pageview_id", "timestamp_ntz'2014-01-06 10:00:00' as created_at", "id % 300 as website_session_id", "'/products' as pageview_url")
    found = steps_in_order(views, PAGES)
    assert found.rdd.getNumPartitions() == 101
    assert found.count() == 300


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ordered_funnel_narrows(spark, data_root, tables):
    rows = jobs.ordered_funnel(spark, f"{data_root}/{tables}").collect()
    quarters = {(r["yr"], r["qtr"]) for r in rows}
    assert len(rows) == 7 * len(quarters)
    for quarter in quarters:
        counts = [r["sessions"] for r in sorted(rows, key=lambda r: r["step"]) if (r["yr"], r["qtr"]) == quarter]
        assert counts == sorted(counts, reverse=True) and counts[0] > 0
    landed = "SELECT COUNT(DISTINCT website_session_id) FROM website_sessions JOIN website_pageviews USING (website_session_id)"
    assert sum(r["sessions"] for r in rows if r["step"] == 1) == duck(f"{data_root}/{tables}").sql(landed).fetchall()[0][0]


@pytest.mark.parametrize("least", ["0.001", "0.1"])
def test_basket_rules_equal_brute_force(spark, least):
    draw = random.Random(2)
    baskets = [draw.sample([1, 2, 3, 10, 20], draw.randint(1, 4)) for _ in range(300)]
    count = Counter(s for b in baskets for n in range(1, 5) for s in itertools.combinations(sorted(b), n))
    rounded = lambda a, b: (Decimal(a) / Decimal(b)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    want = set()
    for items, n in count.items():
        for one in items if len(items) > 1 and n >= Decimal(least) * 300 else ():
            rest = tuple(x for x in items if x != one)
            want.add((",".join(map(str, rest)), one, n, rounded(n, 300), rounded(n, count[rest]), rounded(n * 300, count[rest] * count[one,])))
    df = spark.createDataFrame([(b,) for b in baskets], "own array<int>")
    assert set(map(tuple, association_rules(df, "own", Decimal(least)).collect())) == want
    assert association_rules(df.filter("false"), "own", Decimal(least)).count() == 0
