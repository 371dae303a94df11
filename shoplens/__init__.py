"""shoplens: storefront analytics on Spark.

Traffic and conversion trends, marketing-channel breakdowns, landing-page and
billing-page A/B tests with projected lift, checkout funnels, page click-through,
product margins and cross-selling, computed from an online shop's sessions,
pageviews, orders and order items with Spark DataFrames.
"""

__version__ = "0.1.0"
