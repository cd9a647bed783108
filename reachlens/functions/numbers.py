"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def integral_or_null(text: Column | str) -> Column:
    """Integer value of a decimal text when it is integral ('12', '12.0'), else null.

    Goes through a decimal because casting '12.0' straight to a long gives null;
    ``try_cast`` never raises, whatever the session's ANSI setting.
    """
    dec = _c(text).try_cast("decimal(38,18)")
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def parse_content_id(text: Column | str) -> Column:
    """Campaign content id: 0 for null, the integer for integral text, else null."""
    c = _c(text)
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(integral_or_null(c))


def click_rate_percent(clicked: Column | str, users: Column | str) -> Column:
    """clicked / users * 100, rounded to two decimals with halves to even.

    Computed as rint(x * 100) / 100 on the double, which is how NumPy rounds;
    1 click of 32 users gives 3.12.
    """
    rate = _c(clicked).cast("double") / _c(users).cast("double") * F.lit(100.0)
    return F.rint(rate * F.lit(100.0)) / F.lit(100.0)
