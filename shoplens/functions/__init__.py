"""Column-level helpers: exact ratios, calendar periods and predicates."""

from shoplens.functions.measures import (
    GRAINS,
    flag,
    is_exactly,
    money_ratio,
    period_columns,
    period_names,
    rate,
    share,
    ts,
)

__all__ = [
    "GRAINS",
    "flag",
    "is_exactly",
    "money_ratio",
    "period_columns",
    "period_names",
    "rate",
    "share",
    "ts",
]
