"""Messages: resolving a campaign's transaction ids to message rows.

Messages live in a primary store and a fallback store.  The fallback is
consulted per transaction: when the primary store has no row for it, or has
one with no creation time (an incomplete copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.plans import PERIOD

PRIMARY, FALLBACK = "primary", "fallback"


# Tasks that share the messages of one transaction.
SHARES = 16


def primary_coverage(messages: DataFrame) -> DataFrame:
    """Per transaction id: whether the primary store answers it fully.

    One aggregate row per transaction (partial aggregation runs map-side, so
    a transaction with millions of messages costs one row per map task).
    """
    return messages.groupBy("transaction_id").agg(
        F.max(F.when(F.col("store") == PRIMARY, 1).otherwise(0)).alias("__has_primary"),
        F.max(
            F.when((F.col("store") == PRIMARY) & F.col("created_at").isNull(), 1).otherwise(0)
        ).alias("__primary_incomplete"),
        F.max(F.when(F.col("store") == FALLBACK, 1).otherwise(0)).alias("__has_fallback"),
    ).withColumn(
        "needs_fallback", (F.col("__has_primary") == 0) | (F.col("__primary_incomplete") == 1)
    )


def resolve_messages(ids: DataFrame, message_temp: DataFrame) -> DataFrame:
    """Raw message stage table: one row per (campaign id-list entry, message row),
    primary rows of every id plus fallback rows of ids that fall back; rows
    without a creation time are dropped.

    One transaction may hold a large part of all messages.  They are dealt by message id into
    ``SHARES`` shares, and the far shorter list of ids is repeated for each share, so no task has to
    take a whole transaction.  What is decided per transaction comes from counts made before the join.
    """
    coverage = primary_coverage(message_temp).select("transaction_id", "needs_fallback")
    wanted = ids.join(coverage, "transaction_id").withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    messages = message_temp.where(F.col("created_at").isNotNull()).withColumn(
        "__share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int")
    )
    chosen = (F.col("store") == PRIMARY) | ((F.col("store") == FALLBACK) & F.col("needs_fallback"))
    return messages.join(wanted, ["transaction_id", "__share"]).where(chosen).select(
        PERIOD, "campaign_id", "transaction_id", "id", "created_at"
    )


def unresolved_transactions(ids: DataFrame, message_temp: DataFrame) -> DataFrame:
    """Distinct ids of the period that the primary store cannot fully answer,
    with whether the fallback store has them."""
    wanted = ids.select(PERIOD, "transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    joined = wanted.join(primary_coverage(message_temp), "transaction_id", "left")
    return joined.where(F.coalesce(F.col("needs_fallback"), F.lit(True))).select(
        PERIOD,
        "transaction_id",
        (F.coalesce(F.col("__has_fallback"), F.lit(0)) == 1).alias("in_fallback"),
    )


def dedup_messages(resolved: DataFrame) -> DataFrame:
    """Message stage table: one row per (transaction, message id); a pair listed
    under several campaigns goes to the lowest campaign id."""
    return resolved.groupBy(PERIOD, "transaction_id", F.col("id").alias("temp_id")).agg(
        F.min("campaign_id").alias("campaign_id")
    ).select(PERIOD, "campaign_id", "transaction_id", "temp_id")
