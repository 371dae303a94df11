"""Next rows and earlier facts, with groups cut into many pieces, against brute force. Rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplens.operators.sequences import long_groups, with_next, with_visits_before

START = dt.datetime(2014, 1, 1)


@pytest.mark.parametrize("span", [1, 3, 1000, None])
def test_next_row_across_pieces(spark, span):
    draw = random.Random(span)
    rows = [(draw.choice([1, 1, 1, 2, 3]), i, draw.choice("abc")) for i in draw.sample(range(200), 90)] + [(4, 500, "z")]
    want = []
    for group in (1, 2, 3, 4):
        own = [url for _, _, url in sorted(r for r in rows if r[0] == group)]
        want += [(group, a, b) for a, b in zip(own, [*own[1:], None])]
    # Repeated rows count once.
    df = spark.createDataFrame(rows + rows[:20], "grp int, id long, url string").repartition(4)
    assert sorted(map(str, map(tuple, with_next(df, "grp", "id", "url", span).collect()))) == sorted(map(str, want))


def test_whole_groups_are_shuffled_once(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (1, 4, "b"), (2, None, "a"), (2, None, "a"), (2, 5, "c")], "grp int, id long, url string")
    pairs = with_next(df, "grp", "id", "url").groupBy("grp", "url", "next").count()
    assert {tuple(r) for r in pairs.collect()} == {(1, "a", "b", 2), (1, "b", "a", 1), (1, "b", None, 1), (2, "a", "c", 1), (2, "c", None, 1)}
    initial = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert initial.count("Exchange ") == 1
    assert [r[0] for r in long_groups(df, "grp", 3).collect()] == [1]


def test_facts_before_a_row(spark):
    draw = random.Random(1)
    moment = lambda: START + dt.timedelta(minutes=10 * draw.randrange(0, 6 * 24 * 3))
    # Visitor 1 has most visits; visitor 9 has none, and visitor 8 no order.
    facts = [(draw.choice([1, 1, 1, 1, 2, 3, 8]), (moment(), i)) for i in range(300)]
    rows = [(draw.choice([1, 1, 2, 3, 9]), moment(), i) for i in range(120)] + [(3, START - dt.timedelta(days=1), 999), (None, START, 1000)]
    found = with_visits_before(
        spark.createDataFrame(rows, "user long, at timestamp_ntz, n int"),
        spark.createDataFrame(facts, "user long, fact struct<at: timestamp_ntz, id: int>"),
        "user", "at",
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [f for user, f in facts if user == r["user"] and f[0] <= r["at"]]
        assert (r["earliest"] and tuple(r["earliest"])) == (min(earlier) if earlier else None)
        assert (r["latest"] and tuple(r["latest"])) == (max(earlier) if earlier else None)
