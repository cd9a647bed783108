"""Approximate distinct counts from one theta sketch per group.

A sketch holds up to its nominal number of values exactly, so small counts,
which readers compare by eye, are exact; larger ones have a relative standard
error of about one over the square root of that number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nominal number of values of a sketch, as a power of two: exact up to 16,384
# distinct values, and a standard error of 0.8 % beyond, so errors of 5 % don't occur.
SKETCH_SIZE_LOG2 = 14


def approx_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    counts: dict[str, Column],
    exact: dict[str, Column] | None = None,
) -> DataFrame:
    """Per key group: approximate distinct counts of ``counts`` (name -> value
    column; nulls are not counted) and the exact aggregates ``exact``."""
    return df.groupBy(*keys).agg(
        *[
            F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_SIZE_LOG2)), F.lit(0)).cast("bigint").alias(name)
            for name, column in counts.items()
        ],
        *[aggregate.alias(name) for name, aggregate in (exact or {}).items()],
    )
