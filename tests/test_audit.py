"""The audit finds every planted fault and names its row. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.plans.audit import failing_rows, storefront_audit
from shoplens.sources.tables import SCHEMAS, ShopTables

DAY = dt.datetime(2014, 5, 1)
THANKS = "/thank-you-for-your-order"


def made_up_shop(spark) -> ShopTables:
    usd = Decimal
    rows = {
        "website_sessions": [(s, DAY, s, 0, None, None, None, None, None) for s in (1, 2, 3)],
        # Session 9 doesn't exist; one of its views came twice. Session 3 was thanked without an order.
        "website_pageviews": [(1, DAY, 1, THANKS), (2, DAY, 3, THANKS), (3, DAY, 9, "/home"), (3, DAY, 9, "/home"), (4, DAY, None, "/home")],
        "shop_orders": [
            (1, DAY, 1, 1, 1, 2, usd(30), usd(9)),
            (2, DAY, 8, 1, 1, 1, usd(10), usd(9)),  # unknown session
            (3, DAY, None, 1, 1, 0, usd(0), usd(0)),  # no items, so no lead item
            (4, DAY, 2, 1, 2, 1, usd(11), usd(9)),  # another price, and another lead product
            (5, DAY, 2, 1, 1, 1, usd(20), usd(9)),  # two lead items, but one counted
        ],
        "order_items": [
            (1, DAY, 1, 1, 1, usd(20), None), (2, DAY, 1, 2, 0, usd(10), None), (3, DAY, 2, 1, 1, usd(10), None),
            (4, DAY, 4, 1, 1, usd(10), None), (5, DAY, 5, 1, 1, usd(10), None), (6, DAY, 5, 1, 1, usd(10), None),
            (7, DAY, 77, 7, 1, usd(10), None),  # unknown order and product
        ],
        "order_item_refunds": [(1, DAY, 1, usd(15)), (2, DAY, 1, usd(6)), (3, DAY, 2, usd(10)), (4, DAY, 66, usd(1)), (5, DAY, None, usd(1))],
        "products": [(1, DAY, "Bear"), (2, DAY, "Panda")],
    }
    return ShopTables(spark, lambda name: spark.createDataFrame(rows[name], SCHEMAS[name]))


FAULTS = {
    ("pageview_session", 3), ("order_session", 2), ("item_order", 7), ("item_product", 7), ("refund_item", 4),
    ("order_price", 4), ("order_count", 5), ("order_lead", 3), ("order_lead", 4), ("order_lead", 5),
    ("refund_amount", 1), ("thankyou_order", 3),
}
CHECKED = {
    "pageview_session": 3, "order_session": 4, "item_order": 7, "item_product": 7, "refund_item": 4,
    "order_price": 5, "order_count": 5, "order_lead": 5, "refund_amount": 2, "thankyou_order": 2,
}


def test_faults_are_listed_once(spark):
    found = [tuple(r) for r in failing_rows(made_up_shop(spark)).collect()]
    assert sorted(found) == sorted(FAULTS)


def test_second_audit_replaces_the_first(spark):
    for _ in range(2):
        rows = storefront_audit(made_up_shop(spark), "audit_test").collect()
        assert {r["check_name"]: r["rows_checked"] for r in rows} == CHECKED
        assert {r["check_name"]: r["rows_failed"] for r in rows} == {c: sum(f == c for f, _ in FAULTS) for c in CHECKED}
        assert spark.table("audit_test.failing_rows").count() == len(FAULTS)


def test_empty_tables_pass(spark):
    empty = ShopTables(spark, lambda name: spark.createDataFrame([], SCHEMAS[name]))
    assert {tuple(r) for r in storefront_audit(empty, "audit_test").collect()} == {(c, 0, 0) for c in CHECKED}
