"""Reporting period: one calendar month from which every bound and label derives."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

_MONTH = re.compile(r"^(\d{4})-(\d{2})$")
# English whatever the machine's language, since file names hold them.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


@dataclass(frozen=True, order=True)
class Period:
    """A reporting month, written ``YYYY-MM``.

    The monthly run reads campaigns sent from 1 January of the period's year
    up to the end of the month, and reports on sends inside the month itself.
    """

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month out of range: {self.month}")

    @classmethod
    def parse(cls, text: str | Period) -> Period:
        if isinstance(text, Period):
            return text
        if text == "last month":
            return cls.before(dt.date.today())
        match = _MONTH.match(text.strip())
        if not match:
            raise ValueError(f"expected a month as YYYY-MM, got {text!r}")
        return cls(int(match.group(1)), int(match.group(2)))

    @classmethod
    def before(cls, day: dt.date) -> Period:
        """The calendar month before the one that ``day`` is in."""
        last = day.replace(day=1) - dt.timedelta(days=1)
        return cls(last.year, last.month)

    @classmethod
    def months_of(cls, year: int) -> list[Period]:
        return [cls(year, m) for m in range(1, 13)]

    @property
    def label(self) -> str:
        """``YYYY-MM``, the key under which stage tables and reports are stored."""
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def report_date(self) -> str:
        """``01-MM-YYYY``, the ``Date`` column of the grouped reports."""
        return f"01-{self.month:02d}-{self.year:04d}"

    @property
    def month_name(self) -> str:
        return MONTH_NAMES[self.month - 1]

    @property
    def month_start(self) -> dt.datetime:
        return dt.datetime(self.year, self.month, 1)

    @property
    def next_month_start(self) -> dt.datetime:
        if self.month == 12:
            return dt.datetime(self.year + 1, 1, 1)
        return dt.datetime(self.year, self.month + 1, 1)

    @property
    def year_start(self) -> dt.datetime:
        return dt.datetime(self.year, 1, 1)

    def send_months(self, include_january: bool = False) -> tuple[int, int]:
        """Inclusive range of send-month numbers the monthly run keeps.

        January is left out unless it is the target month itself (its data is
        reported in its own run), or unless ``include_january`` is set.
        """
        if include_january or self.month == 1:
            return 1, self.month
        return 2, self.month

    def __str__(self) -> str:
        return self.label
