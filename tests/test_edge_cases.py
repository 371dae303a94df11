"""Hand-worked answers on a ten-session shop built by the test.

The rows are made up for the test. Each session exercises one edge: a time exactly
on a strict bound, a full funnel, an abandoned cart, a session without pageviews,
brand traffic, a reloaded billing page, a session straddling the inclusive billing
window, a session in two marketing channels with two orders, and one in no channel.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shoplens import jobs
from shoplens.sources.tables import SCHEMAS

SESSIONS = [
    # id, created_at, source, campaign, referer, device, pages
    (1, "2012-06-19 00:00:00", "gsearch", "nonbrand", "r", "desktop", ["/home"]),
    (2, "2012-06-19 09:00:00", "gsearch", "nonbrand", "r", "desktop",
     ["/lander-1", "/products", "/the-original-mr-fuzzy", "/cart", "/shipping", "/billing",
      "/thank-you-for-your-order"]),
    (3, "2012-07-01 09:00:00", "gsearch", "nonbrand", "r", "mobile",
     ["/home", "/products", "/the-original-mr-fuzzy", "/cart"]),
    (4, "2012-07-02 09:00:00", "gsearch", "nonbrand", "r", "mobile", []),
    (5, "2012-07-03 09:00:00", "gsearch", "brand", "r", "desktop", ["/home"]),
    (6, "2012-10-01 09:00:00", "gsearch", "nonbrand", "r", "desktop", ["/billing", "/billing"]),
    (7, "2012-10-28 09:00:00", "bsearch", "nonbrand", "r", "mobile", ["/billing-2"]),
    (8, "2012-11-27 00:00:00", None, None, "r", "desktop", ["/billing", "/billing-2"]),
    (9, "2014-12-05 09:00:00", None, "brand", None, "desktop", ["/products"]),
    (10, "2015-01-10 09:00:00", "social", "pilot", "r", "mobile", []),
]

ORDERS = [
    # order, session, created_at, primary product, items (product, is_primary, price, cogs)
    (1, 2, "2012-06-19 09:06:00", 1, [(1, 1, "50", "20")]),
    (2, 6, "2012-10-01 09:05:00", 1, [(1, 1, "50", "20")]),
    (3, 7, "2012-10-28 09:05:00", 2, [(2, 1, "60", "22")]),
    (4, 9, "2014-12-05 09:05:00", 1, [(1, 1, "50", "20"), (3, 0, "45", "15"), (4, 0, "30", "10")]),
    (5, 9, "2014-12-05 09:10:00", 2, [(2, 1, "60", "22")]),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("edge_shop"))
    sessions, views = [], []
    for sid, created, src, camp, ref, device, pages in SESSIONS:
        start = _ts(created)
        sessions.append((sid, start, sid, 0, src, camp, None, device, ref))
        for k, url in enumerate(pages, start=1):
            views.append((10 * sid + k, start + dt.timedelta(minutes=k - 1), sid, url))
    orders, items = [], []
    item_id = 0
    for oid, sid, created, primary, lines in ORDERS:
        at = _ts(created)
        price = sum(Decimal(p) for _, _, p, _ in lines)
        cost = sum(Decimal(c) for _, _, _, c in lines)
        orders.append((oid, at, sid, sid, primary, len(lines), price, cost))
        for product, is_primary, p, c in lines:
            item_id += 1
            items.append((item_id, at, oid, product, is_primary, Decimal(p), Decimal(c)))
    products = [(i, _ts("2012-03-19 00:00:00"), f"product {i}") for i in range(1, 6)]
    rows = {
        "website_sessions": sessions,
        "website_pageviews": views,
        "shop_orders": orders,
        "order_items": items,
        "products": products,
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df):
    return sorted(
        (tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()),
        key=lambda r: tuple((v is None, v) for v in r),
    )


def _one(df):
    return tuple(float(v) if isinstance(v, Decimal) else v for v in df.collect()[0])


def test_traffic(spark, shop):
    assert _rows(jobs.monthly_source_conversion(spark, shop)) == [
        (2012, 6, 2, 1, 0.5), (2012, 7, 3, 0, 0.0), (2012, 10, 1, 1, 1.0)
    ]
    assert (2012, 7, 1, 0, 2, 0) in _rows(jobs.monthly_device_split(spark, shop))
    assert (2012, 7, 0, 0, 2, 0) in _rows(jobs.monthly_nonbrand_device_split(spark, shop))
    q = _rows(jobs.quarterly_efficiency(spark, shop))
    assert (2012, 3, 3, 0, 0.0, None, None, None) in q
    assert (2014, 4, 1, 2, 2.0, 185.0, 92.5, 185.0) in q
    assert [tuple(r) for r in jobs.quarterly_volume(spark, shop).collect()] == [
        (2012, 2, 2, 1), (2012, 3, 3, 0), (2012, 4, 3, 2), (2014, 4, 1, 2), (2015, 1, 1, 0)
    ]
    assert (2014, 4, 0, 0, 2, 0, 2) in _rows(jobs.quarterly_channel_orders(spark, shop))
    assert (2015, 1, None, None, None, None, None) in _rows(jobs.quarterly_channel_conversion(spark, shop))


def test_splits_by_campaign_channel_and_product(spark, shop):
    campaign = jobs.monthly_campaign_split(spark, shop)
    assert _rows(campaign) == [(2012, 6, 2, 1, 0, 0), (2012, 7, 2, 0, 1, 0), (2012, 10, 1, 1, 0, 0)]
    # June: two gsearch; July: three; October: one gsearch and one bsearch.
    assert [r[:4] for r in _rows(jobs.monthly_channel_sessions(spark, shop))] == [(2012, 6, 2, 0), (2012, 7, 3, 0), (2012, 10, 1, 1)]
    margin = {tuple(r)[:2]: r.asDict() for r in jobs.monthly_product_margin(spark, shop).collect()}
    # December 2014: items at 50, 45, 30 and 60, which cost 20, 15, 10 and 22.
    assert {Decimal("185.00"), Decimal("118.00")} <= set(margin[2014, 12].values())
    assert {Decimal("50.00"), Decimal("30.00")} <= set(margin[2012, 6].values())


def test_landing_test(spark, shop):
    assert _one(jobs.first_test_pageview(spark, shop)) == (21,)
    assert _one(jobs.last_control_session(spark, shop)) == (3,)
    assert _one(jobs.sessions_since_test(spark, shop)) == (2,)
    assert _rows(jobs.test_first_pageviews(spark, shop)) == [(2, 21), (3, 31)]
    assert _rows(jobs.landing_page_conversion(spark, shop)) == [("/home", 1, 0, 0.0), ("/lander-1", 1, 1, 1.0)]
    assert _one(jobs.landing_test_lift(spark, shop)) == (0.0, 1.0, 1.0, 2, 2.0)


def test_funnel(spark, shop):
    flags = jobs.pageview_step_flags(spark, shop).collect()
    assert len(flags) == 12
    empty = [r for r in flags if r.website_session_id == 4]
    assert len(empty) == 1 and empty[0].pageview_url is None and sum(empty[0][3:]) == 0
    full = [r for r in flags if r.website_session_id == 2]
    # One row per page in the order of the visit, each with its own flag; this session skipped the homepage.
    assert [r[3:].index(1) for r in full] == list(range(1, 8)) and all(sum(r[3:]) == 1 for r in full)
    counts = {r[0]: r[1:] for r in _rows(jobs.funnel_step_counts(spark, shop))}
    assert counts["saw_homepage"] == (1, 1, 1, 1, 1, 1, 1)
    assert counts["saw_custom_lander"] == (1, 1, 1, 1, 1, 1, 1)
    assert counts["uh oh ... check logic"] == (1, 0, 0, 0, 0, 0, 0)
    corrected = {r[0]: r[1:] for r in _rows(jobs.funnel_step_counts_corrected(spark, shop))}
    assert corrected["saw_homepage"] == (1, 1, 1, 1, 0, 0, 0)
    rates = {r[0]: r[1:] for r in _rows(jobs.funnel_click_rates(spark, shop))}
    assert rates["uh oh ... check logic"] == (1, 0.0, None, None, None, None, None)
    fixed = {r[0]: r[1:] for r in _rows(jobs.funnel_click_rates_corrected(spark, shop))}
    assert fixed["saw_homepage"] == (1, 1.0, 1.0, 1.0, 0.0, None, None)


def test_billing(spark, shop):
    assert _rows(jobs.billing_revenue_per_session(spark, shop)) == [("/billing", 1, None), ("/billing-2", 1, None)]
    assert _rows(jobs.billing_revenue_corrected(spark, shop)) == [("/billing", 1, 50.0), ("/billing-2", 1, 60.0)]
    assert _one(jobs.billing_views_past_month(spark, shop)) == (2,)
    assert _one(jobs.billing_test_lift(spark, shop)) == (50.0, 60.0, 10.0, 2, 20.0)


def test_products(spark, shop):
    margins = _rows(jobs.monthly_product_margin(spark, shop))
    assert (2012, 6, 50.0, 30.0, None, None, None, None, None, None, 50.0, 30.0) in margins
    assert (2014, 12, 50.0, 30.0, 60.0, 38.0, 45.0, 30.0, 30.0, 20.0, 185.0, 118.0) in margins
    assert _rows(jobs.monthly_product_clickthrough(spark, shop)) == [
        (2012, 6, 1, 1, 1.0, 1, 1.0), (2012, 7, 1, 1, 1.0, 0, 0.0), (2014, 12, 1, 0, 0.0, 2, 2.0)
    ]
    pairs = sorted((r.order_id, r.cross_sell_product_id) for r in jobs.cross_sell_pairs(spark, shop).collect())
    assert pairs == [(4, 3), (4, 4), (5, None)]
    assert _rows(jobs.cross_sell_matrix(spark, shop)) == [
        (1, 1, 0, 0, 1, 1, 0.0, 0.0, 1.0, 1.0), (2, 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)
    ]
