"""Column expressions shared by the plans.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_SUM_TYPE = "decimal(28,2)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: str | Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact-match code -> label; unmatched (and null) codes give ``default``."""
    c = col_(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact-match value -> value; every other value passes through."""
    c = col_(c)
    return lookup(c, mapping, default=None).otherwise(c) if mapping else c


def floor_at(c: str | Column, lower) -> Column:
    """Lower clamp; a null stays null."""
    c = col_(c)
    return F.when(c < F.lit(lower), F.lit(lower)).otherwise(c)


def safe_ratio(num: str | Column, den: str | Column, default: float | None) -> Column:
    """``num / den`` as a double when ``den > 0``, else ``default``."""
    num, den = col_(num), col_(den)
    ratio = num.cast("double") / den.cast("double")
    out = F.when(den > 0, ratio)
    return out.otherwise(F.lit(default).cast("double")) if default is not None else out


def sum_or_zero(c: str | Column, dtype: str = NET_SUM_TYPE) -> Column:
    """Sum ignoring nulls, 0 when every value is null (or there are none)."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(dtype)


def exact_mean(c: str | Column) -> Column:
    """Mean of non-null values as a double, from the exact sum.

    Summing decimals exactly and dividing once makes the result independent
    of partitioning and row order.
    """
    c = col_(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def iso_week(d: str | Column) -> Column:
    """ISO week-year and week of a date, as ``YYYY-Www``."""
    d = col_(d)
    return F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def year_month(d: str | Column) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(col_(d), "yyyy-MM")


def is_true(c: Column) -> Column:
    """A predicate where null counts as false."""
    return F.coalesce(c, F.lit(False))


def not_null(*cols: str | Column) -> Column:
    """True when every one of ``cols`` is non-null."""
    out = None
    for c in cols:
        cond = col_(c).isNotNull()
        out = cond if out is None else out & cond
    return out
