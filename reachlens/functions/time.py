"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Click times are stored in UTC and reported in India Standard Time, a fixed
# offset of 5 hours 30 minutes with no daylight saving.
LOCAL_OFFSET_MINUTES = 330


def ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal built from its text, so that no
    session or process time zone can shift it."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def effective_send_time(
    scheduled: Column | str = "schedule_date_time", final: Column | str = "final_datetime"
) -> Column:
    """The scheduled time when present, else the final time."""
    return F.coalesce(_c(scheduled), _c(final))


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` text of a timestamp without time zone, fraction dropped.

    Taken from the timestamp's own text: ``date_format`` would pass it through
    the session time zone and move wall times that fall in a daylight-saving
    gap there.
    """
    return F.substring(_c(ts).cast("timestamp_ntz").cast("string"), 12, 8)


def local_time(ts: Column | str, minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Shift a stored timestamp by a fixed number of minutes."""
    return _c(ts) + F.make_interval(mins=F.lit(minutes))


def month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months between two timestamps, ignoring the day; may be negative.

    ``months_between`` is fractional and day-aware, which is not wanted here:
    30 April to 1 June counts as 2.
    """
    a, b = _c(later), _c(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def age_bucket(months: Column | str) -> Column:
    """Right-closed age bins: up to 1 month (including 0 and negatives) is '1',
    then '2', '3', and 4 or more is '3+'.  Null stays null."""
    m = _c(months)
    return (
        F.when(m <= 1, F.lit("1"))
        .when(m <= 2, F.lit("2"))
        .when(m <= 3, F.lit("3"))
        .when(m > 3, F.lit("3+"))
    )
