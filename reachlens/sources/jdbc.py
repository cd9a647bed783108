"""Loading tables from an external relational database over JDBC.

These readers replace hand-written paging and id-batch loops: Spark splits a
keyed table into ranges read in parallel by the executors, and retries a
failed range as an ordinary task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The result of one SQL query text, read in one partition with a fetch size."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .option("fetchsize", str(fetch_size))
        .options(**dict(properties or {}))
        .load()
    )


def jdbc_range_scan(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    lower_bound: int = 1,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A large keyed table read in ``num_partitions`` key ranges, keys above 0 only.

    The bounds only decide how the key space is split; every row with a key
    above 0 is read exactly once whatever they are, including keys beyond
    ``upper_bound``, which the last range takes.
    """
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .options(**dict(properties or {}))
        .load()
    )
    return df.where(F.col(key) > 0)
