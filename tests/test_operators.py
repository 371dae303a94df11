"""Operators against brute-force Python on small made-up clickstreams with odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from shoplens.operators.funnels import page_clickthrough, session_step_flags
from shoplens.operators.pages import first_pages

SCHEMA = "website_pageview_id bigint, created_at timestamp_ntz, website_session_id bigint, pageview_url string"
URLS = ["/home", "/products", "/cart", "/PRODUCTS", "/products?x=1"]


def _views(seed: int, n: int = 400):
    """Made-up views: one busy session, reloads, repeated ids, NULL sessions, ids out of time order."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        session = 1 if rng.random() < 0.35 else rng.choice([2, 3, 4, 5, 6, None])
        at = dt.datetime(2014, rng.randint(1, 3), rng.randint(1, 28), rng.randint(0, 23))
        rows.append((1000 + i, at, session, rng.choice(URLS)))
    rows += rng.sample(rows, 40)  # repeated deliveries
    return rows


def _brute_clickthrough(rows, orders):
    views = {r[0]: r for r in rows if r[2] is not None}.values()
    out = {}
    for (url, yr, mth), group in itertools.groupby(
        sorted(views, key=lambda r: (r[3], r[1].year, r[1].month)), key=lambda r: (r[3], r[1].year, r[1].month)
    ):
        group = list(group)
        sessions = {r[2] for r in group}
        clicked = {
            r[2] for r in group
            if any(o[2] == r[2] and o[0] > r[0] for o in views)
        }
        out[(url, yr, mth)] = (len(sessions), len(clicked), sum(orders.get(s, 0) for s in sessions))
    return out


def test_page_clickthrough_matches_pairwise(spark):
    for seed in (1, 2):
        rows = _views(seed)
        orders = {1: 2, 3: 1}
        df = spark.createDataFrame(rows, SCHEMA)
        totals = spark.createDataFrame(list(orders.items()), "website_session_id bigint, orders bigint")
        got = {
            (r.pageview_url, r.yr, r.mth): (r.sessions_to_page, r.clicked_to_next_page, r.orders)
            for r in page_clickthrough(df, totals, "month").collect()
        }
        assert got == _brute_clickthrough(rows, orders)


def test_first_pages_and_flags_match_brute_force(spark):
    rows = _views(3)
    df = spark.createDataFrame(rows, SCHEMA)
    firsts = {r.website_session_id: (r.landing_pageview_id, r.landing_page) for r in first_pages(df).collect()}
    expected = {}
    for r in sorted(rows):
        if r[2] is not None and r[2] not in expected:
            expected[r[2]] = (r[0], r[3])
    assert firsts == expected
    flags = session_step_flags(df, {"cart": F.col("pageview_url") == "/cart", "products": F.col("pageview_url") == "/products"})
    got = {r.website_session_id: (r.cart, r.products) for r in flags.collect()}
    want = {
        s: (int(any(r[2] == s and r[3] == "/cart" for r in rows)), int(any(r[2] == s and r[3] == "/products" for r in rows)))
        for s in {r[2] for r in rows if r[2] is not None}
    }
    assert got == want
