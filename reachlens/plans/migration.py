"""Doing without the fallback stores: what only they can answer, copied into the primary ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.plans.messages import FALLBACK, PRIMARY, primary_coverage

#: Columns of a copied row, besides its source table; each source lacks some of them.
COPIED = {
    "message_id": "bigint", "transaction_id": "string", "created_at": "timestamp_ntz",
    "status": "int", "uid": "bigint", "channel": "string",
}


def messages_to_copy(message_temp: DataFrame) -> DataFrame:
    """Fallback messages with a creation time of the transactions that fall back to them."""
    open_ids = primary_coverage(message_temp).where("needs_fallback and __has_fallback = 1").select("transaction_id")
    complete = message_temp.where((F.col("store") == FALLBACK) & F.col("created_at").isNotNull())
    return complete.join(open_ids, "transaction_id", "left_semi")


def events_to_copy(delivery_log: DataFrame) -> DataFrame:
    """Complete fallback events of the messages without any primary event, be it an incomplete one."""
    answered = delivery_log.where(F.col("store") == PRIMARY).select("temp_id").distinct()
    complete = delivery_log.where(F.col("store") == FALLBACK).na.drop(subset=["status", "uid", "channel"])
    return complete.join(answered, "temp_id", "left_anti")


def copied_rows(source_table: str, rows: DataFrame, key: str) -> DataFrame:
    """The rows in the layout that both tables share, null where the source lacks a column."""
    named = rows.withColumnRenamed(key, "message_id")
    columns = [(F.col(c) if c in named.columns else F.lit(None)).cast(t).alias(c) for c, t in COPIED.items()]
    return named.select(F.lit(source_table).alias("source_table"), *columns)


def primary_store(table: DataFrame, copied: DataFrame) -> DataFrame:
    """The primary rows of a table with the copied ones added as primary."""
    return table.where(F.col("store") == PRIMARY).unionByName(copied.withColumn("store", F.lit(PRIMARY)))
