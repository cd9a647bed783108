"""Row filters of the monthly run.

Time filters are written as timestamp ranges rather than ``year()`` or
``month()`` tests wherever the semantics allow, because ranges reach the
Parquet reader as pushed filters and skip row groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.time import effective_send_time, ntz_literal
from reachlens.period import Period

# Channels the engagement reports cover.
REPORT_CHANNELS = ("sms", "whatsapp")

# Services whose campaigns promote a content item of the catalogue.
CONTENT_SERVICES = (
    "Training",
    "MedWiki",
    "E-Paper",
    "Clinical Videos",
    "Digital CME",
    "Grand Rounds",
    "SPQs",
)

# User types the click-rate summary is about.
REPORT_USER_TYPES = ("doctor", "Medical Student")

# Link names ending like these are self-tests or A/B variants.  In LIKE
# patterns '_' matches any one character, so 'rehab' and 'myself' match too.
TEST_LINK_PATTERNS = ("%_self", "%_ab")


def _ts(value) -> Column:
    return ntz_literal(value)


def in_range(col: Column | str, start, end) -> Column:
    """``start <= col < end`` on timestamps without time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= _ts(start)) & (c < _ts(end))


def ytd_window(df: DataFrame, period: Period, ts: str = "final_datetime") -> DataFrame:
    """Rows whose ``ts`` lies from 1 January of the period's year to the end of its month."""
    return df.where(in_range(ts, period.year_start, period.next_month_start))


def send_month_in_window(
    send_time: Column, period: Period, include_january: bool = False
) -> Column:
    """Send month number within the period's month window; the year is not tested."""
    lo, hi = period.send_months(include_january)
    return F.month(send_time).between(lo, hi)


def month_window(
    df: DataFrame,
    period: Period,
    include_january: bool = False,
    send_time: Column | None = None,
) -> DataFrame:
    """Rows whose effective send month lies between February (or January) and the
    period's month, in any year.  Null send times are dropped."""
    send = effective_send_time() if send_time is None else send_time
    return df.where(send_month_in_window(send, period, include_january))


def target_month(df: DataFrame, period: Period, ts: Column | str | None = None) -> DataFrame:
    """Rows whose timestamp (default: effective send time) lies inside the period's month."""
    col = effective_send_time() if ts is None else ts
    return df.where(in_range(col, period.month_start, period.next_month_start))


def not_test_link(campaign: Column | str = "campaign") -> Column:
    """False for self-test and A/B link names (case-insensitive LIKE) and for null."""
    c = F.col(campaign) if isinstance(campaign, str) else campaign
    cond = c.isNotNull()
    for pattern in TEST_LINK_PATTERNS:
        cond = cond & ~c.ilike(pattern)
    return cond


def test_link_filter(links: DataFrame) -> DataFrame:
    """Link entries with a service code that are not test variants."""
    return links.where(F.col("service_code").isNotNull() & not_test_link("campaign"))


def complete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows with no null in any of ``columns``; empty text is not null."""
    return df.na.drop(how="any", subset=list(columns))


def one_of(col: Column | str, allowed: Sequence[str]) -> Column:
    """Case-sensitive, untrimmed membership test."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(allowed))
