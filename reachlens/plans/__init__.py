"""Logical plans of the monthly run, one module per subject.

Stage plans carry a ``period`` column (``YYYY-MM``).  A run for one month
tags every row with that month; a backfill tags each campaign with every
month whose window contains it and carries the tag through every join,
grouping and ranking, so the months of a year are computed in one job and
never mix.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from reachlens.period import Period


def as_periods(periods: Period | str | Iterable[Period | str]) -> list[Period]:
    if isinstance(periods, (Period, str)):
        return [Period.parse(periods)]
    return [Period.parse(p) for p in periods]


PERIOD = "period"


def period_keys(extra: Sequence[str] = ()) -> list[str]:
    return [PERIOD, *extra]
