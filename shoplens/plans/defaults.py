"""The shop's own literals: report dates, marketing channels, funnel pages and products.

Reports take these as overridable defaults; operators never see them directly. All
string comparisons are exact, so a mistyped source or a raw path with a query string
matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.measures import is_exactly

# Session start before which the mid-course analyses look.
CUTOFF = "2012-11-27"

# Landing-page test: its sessions start before this date.
LANDING_TEST_END = "2012-07-28"
# Landing-page funnel: sessions starting strictly between these dates.
FUNNEL_START = "2012-06-19"
FUNNEL_END = "2012-07-28"
# Billing-page test window, strictly between these dates.
BILLING_TEST_START = "2012-09-10"
BILLING_TEST_END = "2012-11-10"
# Billing views of the month before the cutoff, both ends inclusive.
BILLING_MONTH_START = "2012-10-27"
BILLING_MONTH_END = "2012-11-27"
# Date after which the fourth product is sold as a primary product.
CROSS_SELL_START = "2014-12-05"

# Traffic of the landing-page test.
TEST_SOURCE = "gsearch"
TEST_CAMPAIGN = "nonbrand"

CONTROL_PAGE = "/home"
TEST_PAGE = "/lander-1"
BILLING_PAGES = ("/billing", "/billing-2")
OLD_BILLING = "/billing"
NEW_BILLING = "/billing-2"
PRODUCTS_PAGE = "/products"

# Funnel pages in visiting order.
HOME = "/home"
LANDER = "/lander-1"
PRODUCTS = "/products"
MRFUZZY = "/the-original-mr-fuzzy"
CART = "/cart"
SHIPPING = "/shipping"
BILLING = "/billing"
THANKYOU = "/thank-you-for-your-order"
# The four product detail pages.
PRODUCT_PAGES = ("/the-original-mr-fuzzy", "/the-heart-bear", "/the-party-panda", "/the-pocket-bear")

# Product ids reported by name, in id order.
PRODUCT_NAMES = {"mrfuzzy": 1, "lovebear": 2, "birthdaybear": 3, "minibear": 4}
# Add-on products reported in the cross-sell matrix.
CROSS_SELL_PRODUCTS = {"x_sold_prod1": 1, "x_sold_prod2": 2, "x_sold_prod3": 3, "x_sold_prod4": 4}


def _src() -> Column:
    return F.col("utm_source")


def _camp() -> Column:
    return F.col("utm_campaign")


def _ref() -> Column:
    return F.col("http_referer")


def source_channels() -> dict[str, Column]:
    """Channels by paid source, and unpaid traffic by referer."""
    return {
        "gsearch_paid": is_exactly("utm_source", "gsearch"),
        "bsearch_paid": is_exactly("utm_source", "bsearch"),
        "organic_search": _src().isNull() & _ref().isNotNull(),
        "direct_type_in": _src().isNull() & _ref().isNull(),
    }


def marketing_channels() -> dict[str, Column]:
    """The five marketing channels; a brand session without source is in two of them."""
    return {
        "gsearch_nonbrand": is_exactly("utm_source", "gsearch") & is_exactly("utm_campaign", "nonbrand"),
        "bsearch_nonbrand": is_exactly("utm_source", "bsearch") & is_exactly("utm_campaign", "nonbrand"),
        "brand_search": is_exactly("utm_campaign", "brand"),
        "organic_search": _src().isNull() & _ref().isNotNull(),
        "direct_type_in": _src().isNull() & _ref().isNull(),
    }


def is_test_traffic() -> Column:
    return (_src() == TEST_SOURCE) & (_camp() == TEST_CAMPAIGN)
