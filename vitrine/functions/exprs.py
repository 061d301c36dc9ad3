"""Ratio, rounding and calendar expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and behaves the same with ANSI mode on or off:
divisions go through ``try_divide`` and never raise on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.config import LOCAL_UTC_OFFSET_US, US_PER_DAY


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_div(a, b) -> Column:
    """a / b as a double; NULL when b is zero or NULL (mart convention)."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def div0(a, b) -> Column:
    """a / b as a double; 0 when b is zero or NULL (report convention)."""
    return F.coalesce(safe_div(a, b), F.lit(0.0))


def pct(a, b) -> Column:
    """a / b × 100; NULL on a zero denominator."""
    return safe_div(a, b) * F.lit(100.0)


def pct0(a, b) -> Column:
    """a / b × 100; 0 on a zero denominator."""
    return div0(a, b) * F.lit(100.0)


def chg_pct(cur, prev) -> Column:
    """(cur − prev) / prev × 100; NULL when prev is zero or NULL."""
    return safe_div(_c(cur) - _c(prev), prev) * F.lit(100.0)


def local_date_of_micros(col, offset_us: int = LOCAL_UTC_OFFSET_US) -> Column:
    """Calendar date at a fixed UTC offset of an epoch-microsecond column.

    Pure integer arithmetic, so the result does not depend on the session
    time zone.
    """
    days = F.floor((_c(col) + F.lit(offset_us)) / F.lit(US_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour_of_micros(col, offset_us: int = LOCAL_UTC_OFFSET_US) -> Column:
    """Hour of day (0–23) at a fixed UTC offset of an epoch-microsecond column."""
    hours = F.floor((_c(col) + F.lit(offset_us)) / F.lit(3600 * 1_000_000))
    return F.pmod(hours, F.lit(24)).cast("long")


def yyyymmdd_to_date(col) -> Column:
    """Parse a yyyyMMdd string; NULL when it does not parse."""
    return F.try_to_date(_c(col), "yyyyMMdd")
