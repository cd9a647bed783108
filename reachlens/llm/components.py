"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.shared_storage import saved


def _pull_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Ties the neighbours of each node (only smaller ones unless `both_ways`) to the least of them.

    The least neighbour is an aggregate that is joined back, so the neighbours of one node may be
    spread over many tasks.
    """
    seen = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    if both_ways:
        seen = seen.union(links.select(F.col("a").alias("node"), F.col("b").alias("near")))
    least = seen.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("least", "node"))
    moved = seen.join(least, "node").where(F.col("near") > F.col("node") if both_ways else F.col("near") != F.col("least"))
    moved = moved.select(F.col("least").alias("a"), F.col("near").alias("b"))
    if not both_ways:
        moved = moved.union(least.select(F.col("least").alias("a"), F.col("node").alias("b")))
    return moved.where("a != b")


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the least node reachable from it, for each node with a link.

    `links` has columns a and b, the ends of each link in any order; repeated links and links of a node
    to itself change nothing.  Alternates between tying each node's larger and smaller neighbours to the
    least one, which leaves one star per component after a number of rounds that grows with the
    logarithm of the longest path.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    ordered, state = saved(ordered), None
    while True:
        ordered = saved(_pull_to_least(_pull_to_least(ordered, True), False).distinct())
        now = ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = ordered.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return ordered.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
