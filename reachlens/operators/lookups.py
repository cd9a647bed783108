"""Star lookups against the code dictionary.

``code_lookups`` holds every small dimension as (id, dim, name) with ids
unique across dimensions, so a lookup is a left join on id against one
dimension's slice and can never multiply rows.  The slices are tiny and fixed
in size; no broadcast is forced: Spark broadcasts them when its size estimate
is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(lookups: DataFrame, dim: str, key: str, name: str) -> DataFrame:
    """One dimension of the dictionary as (key, name)."""
    return lookups.where(F.col("dim") == dim).select(
        F.col("id").alias(key), F.col("name").alias(name)
    )


def with_names(
    df: DataFrame, lookups: DataFrame, specs: Iterable[tuple[str, str, str]], prefix: str = ""
) -> DataFrame:
    """Add one name column per (id column, dim, output column); null when unknown.

    All lookups of one call join against the same slice of the dictionary
    (the dims they need), so Spark builds and ships that slice once and
    reuses it for every join.  ``prefix`` is put before each output name, for
    when an output name equals an input column up to case (Spark resolves
    names case-insensitively).
    """
    specs = list(specs)
    dims = sorted({dim for _, dim, _ in specs})
    slice_ = lookups.where(F.col("dim").isin(dims)).select(
        F.col("id").alias("__lk_id"), F.col("dim").alias("__lk_dim"), F.col("name").alias("__lk_name")
    )
    out = df
    for i, (id_col, dim, name_col) in enumerate(specs):
        side = slice_.select(
            F.col("__lk_id").alias(f"__lk_id_{i}"),
            F.col("__lk_dim").alias(f"__lk_dim_{i}"),
            F.col("__lk_name").alias(prefix + name_col),
        )
        cond = (F.col(id_col) == F.col(f"__lk_id_{i}")) & (F.col(f"__lk_dim_{i}") == F.lit(dim))
        out = out.join(side, cond, "left").drop(f"__lk_id_{i}", f"__lk_dim_{i}")
    return out
