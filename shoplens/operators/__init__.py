"""Reusable DataFrame operators of storefront analytics.

Each operator takes and returns DataFrames, runs no Spark action of its own and holds no
shop-specific literal: dates, URLs, channels and products are passed in by the reports.
"""
