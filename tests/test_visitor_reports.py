"""Hand-worked answers for visitor paths, cohorts, attribution, refunds and seasons. Rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import products, visitors
from shoplens.sources.normalize import plain_path, plain_tag
from shoplens.sources.tables import SCHEMAS, ShopTables


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def shop(spark):
    """Tables from short rows; columns that a test leaves out are NULL."""

    def build(**tables) -> ShopTables:
        def rows(name: str):
            schema = SCHEMAS[name]
            return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in tables.get(name, [])], schema)

        return ShopTables(spark, rows)

    return build


def plain(df) -> set[tuple]:
    return {tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()}


def test_page_transitions(shop):
    pages = {1: ["/home", "/home", "/cart"], 2: ["/home"], None: ["/home"]}
    views = [dict(website_session_id=s, pageview_url=p) for s, own in pages.items() for p in own]
    views = [v | dict(website_pageview_id=i, created_at=at("2014-01-01")) for i, v in enumerate(views)]
    for piece, long in ((1, 0), (2, 0), (100, 0), (1, 3), (1, visitors.LONG_SESSION)):
        found = plain(visitors.page_transitions(shop(website_pageviews=views + views[:2]), piece, long))
        assert found == {("/home", "/home", 1, 1, 0.3333), ("/home", "/cart", 1, 1, 0.3333), ("/home", None, 1, 1, 0.3333), ("/cart", None, 1, 1, 1.0)}


def test_attribution_and_cohorts(shop):
    visit = lambda i, user, when, **source: dict(website_session_id=i, user_id=user, created_at=at(when), **source)
    order = lambda i, user, when, usd: dict(order_id=i, user_id=user, created_at=at(when), price_usd=Decimal(usd))
    t = shop(
        website_sessions=[
            visit(1, 1, "2014-01-31 23:00", utm_source="gsearch", utm_campaign="nonbrand"),
            visit(2, 1, "2014-03-01 10:00"),
            visit(3, 1, "2014-05-01 10:00", http_referer="r"),
            visit(4, 2, "2014-01-05 10:00", utm_source="social"),
        ],
        shop_orders=[
            order(1, 1, "2014-03-01 10:00", "50"),  # at the time of the second visit
            order(2, 1, "2014-04-02 10:00", "30"),
            order(3, 2, "2014-01-04 10:00", "20"),  # before the only visit
            order(4, 7, "2014-01-04 10:00", "9"),  # never visited
        ],
    )
    assert plain(visitors.quarterly_channel_attribution(t)) == {
        (2014, 1, "gsearch_nonbrand", 1, 50.0, 0, 0.0), (2014, 1, "direct_type_in", 0, 0.0, 1, 50.0), (2014, 1, "none", 2, 29.0, 2, 29.0),
        (2014, 2, "gsearch_nonbrand", 1, 30.0, 0, 0.0), (2014, 2, "direct_type_in", 0, 0.0, 1, 30.0),
    }
    # The order of 4 January lies in its visitor's first month; visitor 1 skipped February.
    assert plain(visitors.visitor_cohorts(t)) == {
        (2014, 1, 0, 2, 2, 1, 20.0, 10.0), (2014, 1, 2, 2, 1, 1, 50.0, 35.0), (2014, 1, 3, 2, 0, 1, 30.0, 50.0), (2014, 1, 4, 2, 1, 0, 0.0, 50.0)
    }


def test_net_margin(shop):
    item = lambda i, product, usd, cost: dict(order_item_id=i, product_id=product, created_at=at("2014-01-09"), price_usd=Decimal(usd), cogs_usd=cost and Decimal(cost))
    refund = lambda i, of, when, usd: dict(order_item_refund_id=i, order_item_id=of, created_at=at(when), refund_amount_usd=Decimal(usd))
    t = shop(
        order_items=[item(1, 1, "50", "20"), item(2, 1, "50", None), item(3, 2, "60", "22")],
        order_item_refunds=[refund(1, 1, "2014-02-01", "10"), refund(2, 1, "2014-03-01", "40"), refund(3, None, "2014-02-01", "7"), refund(4, 99, "2014-02-02", "5"), refund(5, 99, "2014-04-02", "1")],
    )
    assert plain(products.monthly_net_margin(t)) == {
        (2014, 1, 1, 2, 1, 0.5, 100.0, 50.0, 50.0, -20.0), (2014, 1, 2, 1, 0, 0.0, 60.0, 0.0, 60.0, 38.0),
        (2014, 2, None, 0, 0, None, 0.0, 12.0, -12.0, -12.0), (2014, 4, None, 0, 0, None, 0.0, 1.0, -1.0, -1.0),
    }


def test_seasonality_fills_empty_months(shop):
    # 100 a month for two years, 300 each December, nothing in May 2013.
    months = [(y, m) for y in (2013, 2014) for m in range(1, 13) if (y, m) != (2013, 5)]
    items = [dict(order_item_id=i, created_at=dt.datetime(y, m, 3), price_usd=Decimal(300 if m == 12 else 100)) for i, (y, m) in enumerate(months)]
    rows = {(r["yr"], r["mth"]): r for r in products.sales_seasonality(shop(order_items=items)).collect()}
    assert len(rows) == 24 and rows[2013, 5]["revenue"] == 0
    assert rows[2013, 6]["trend"] is None and rows[2014, 7]["trend"] is None and rows[2014, 12]["seasonal_index"] == rows[2013, 12]["seasonal_index"]
    assert rows[2013, 7]["trend"] == pytest.approx((50 + 3 * 100 + 0 + 6 * 100 + 300 + 50) / 12)
    assert rows[2013, 12]["seasonal_ratio"] == pytest.approx(300 / (1400 / 12)) == rows[2013, 12]["seasonal_index"]
    assert products.sales_seasonality(shop()).count() == 0


def test_spellings(spark):
    paths = {"/Products/?x=1": "/products", " /HOME ": "/home", "/": "/", "?a": "/", "//": "/", "/Ä/ ?b": "/Ä", "": "/", None: None}
    found = spark.createDataFrame([(p,) for p in paths], "p string").select("p", plain_path("p").alias("q"), plain_tag("p").alias("t")).collect()
    assert {r["p"]: r["q"] for r in found} == paths
    assert {r["p"]: r["t"] for r in found}[" /HOME "] == "/home"
