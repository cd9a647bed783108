"""Delivery events: attaching logs to messages and keeping the best status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.codes import decode_delivery_status, status_priority
from reachlens.operators.ranking import best_per_key
from reachlens.plans import PERIOD
from reachlens.plans.messages import FALLBACK, PRIMARY

LOG_COLUMNS = ("campaign_id", "transaction_id", "id", "created_at", "temp_id", "status", "uid", "channel")


def keyed_scan(table: DataFrame, keys: DataFrame, key: str, table_key: str | None = None) -> DataFrame:
    """Rows of ``table`` whose key is in the key set ``keys[key]``.

    A semi join, never an ``IN`` list built on the driver: the key set can be
    as large as the table.  Null keys never match.
    """
    tk = table_key or key
    wanted = keys.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull())
    return table.join(wanted, table[tk] == wanted["__key"], "left_semi")


def period_logs(resolved: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Delivery events of the resolved messages, from both stores, repeats kept."""
    return keyed_scan(delivery_log, resolved, "id", "temp_id")


def chosen_events(logs: DataFrame) -> DataFrame:
    """Primary events of each message, or its fallback events when it has no
    primary event at all; then only complete events, with status decoded.

    Incomplete primary events are dropped, not replaced by fallback ones.  The
    per-message test is an aggregate joined back rather than a window: it is
    reduced map-side, so one message with a huge number of events never sits
    in a single task, and the join back can be split by adaptive skew
    handling.  It reads only ``temp_id`` and ``store``.
    """
    has_primary = logs.groupBy("temp_id").agg(
        F.max((F.col("store") == PRIMARY).cast("int")).alias("__has_primary")
    )
    return (
        logs.join(has_primary, "temp_id", "left")
        .where(
            (F.col("store") == PRIMARY)
            | ((F.col("store") == FALLBACK) & (F.col("__has_primary") == 0))
        )
        .where(F.col("status").isNotNull() & F.col("uid").isNotNull() & F.col("channel").isNotNull())
        .select("temp_id", decode_delivery_status("status").alias("status"), "uid", "channel")
    )


def resolve_delivery_logs(resolved: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Delivery log stage table: one row per (message row, chosen event)."""
    events = chosen_events(period_logs(resolved, delivery_log))
    return resolved.join(events, resolved["id"] == events["temp_id"], "inner").select(PERIOD, *LOG_COLUMNS)


def best_status(delivery_logs: DataFrame) -> DataFrame:
    """Status stage table: per (period, message id) the most advanced event.

    Seen beats Delivered beats Sent beats Rejected beats anything else; ties
    go to the lowest uid, then channel, campaign, transaction, status text and
    creation time, so the result never depends on row order.
    """
    order = [
        status_priority("status").desc(),
        F.col("uid").asc(),
        F.col("channel").asc(),
        F.col("campaign_id").asc(),
        F.col("transaction_id").asc(),
        F.col("status").asc(),
        F.col("created_at").asc(),
    ]
    return best_per_key(delivery_logs, [PERIOD, "id"], order).select(PERIOD, *LOG_COLUMNS)
