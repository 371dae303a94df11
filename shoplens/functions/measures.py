"""Column helpers shared by every report: exact ratios, calendar periods, literals.

Ratios are computed on decimals, never doubles, so that a rate rounds half away
from zero exactly as a decimal SQL engine does, and a zero divisor gives NULL
instead of an error (Spark's ANSI mode makes plain ``/`` raise on zero).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result types of the measures, shared by every report.
COUNT_T = "decimal(20,0)"
MONEY_T = "decimal(22,2)"
MARGIN_T = "decimal(23,2)"
RATE_T = "decimal(24,4)"
MONEY_RATIO_T = "decimal(26,6)"
SHARE_T = "decimal(38,6)"

# Calendar grains: the period columns each grain groups by.
GRAINS = {"month": ("yr", "mth"), "quarter": ("yr", "qtr"), "year": ("yr",)}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(text: str) -> Column:
    """A timestamp_ntz literal; a date alone means midnight."""
    return F.lit(text).cast("timestamp_ntz")


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator of two counts, 4 places, half away from zero, NULL on 0."""
    n = _col(numerator).cast(COUNT_T)
    d = _col(denominator).cast(COUNT_T)
    return F.try_divide(n, d).cast(RATE_T)


def money_ratio(amount: Column | str, denominator: Column | str) -> Column:
    """A money total over a count, 6 places, half away from zero, NULL on 0 or NULL."""
    m = _col(amount).cast(MONEY_T)
    d = _col(denominator).cast(COUNT_T)
    return F.try_divide(m, d).cast(MONEY_RATIO_T)


def share(part: Column | str, whole: Column | str) -> Column:
    """A money share (such as margin over revenue), 6 places, NULL on a zero whole."""
    p = _col(part).cast(MARGIN_T)
    w = _col(whole).cast(MONEY_T)
    return F.try_divide(p, w).cast(SHARE_T)


def period_columns(ts_col: Column | str, grain: str) -> list[Column]:
    """The calendar period columns (yr and mth or qtr) of a timestamp."""
    t = _col(ts_col)
    parts = {
        "yr": F.year(t).alias("yr"),
        "mth": F.month(t).alias("mth"),
        "qtr": F.quarter(t).alias("qtr"),
    }
    try:
        names = GRAINS[grain]
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}") from None
    return [parts[n] for n in names]


def period_names(grain: str) -> Sequence[str]:
    return GRAINS[grain]


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0; never NULL (NULL counts as false)."""
    return F.when(predicate, 1).otherwise(0)


def is_exactly(c: Column | str, value) -> Column:
    """Exact, null-safe equality: NULL never matches and the result is never NULL."""
    return _col(c).eqNullSafe(F.lit(value))
