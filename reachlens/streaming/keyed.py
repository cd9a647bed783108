"""Keyed tables stored as one reduced partition per merged batch."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.utils import AnalysisException

from reachlens.functions.time import local_time, time_of_day

BATCH = "batch_id"

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """A flat schema from 'name type, ...' text, without needing a session."""
    fields = [part.split() for part in ddl.split(",")]
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


class BatchMergedTable:
    """A keyed table kept as per-batch partial results, reduced on read.

    ``partial`` turns a batch of events into partial rows; ``combine`` folds
    partial rows into fewer partial rows of the same shape; ``reduce`` turns
    partial rows (of any number of batches) into the keyed table.  Because
    folding is associative, the split of events into batches and the points
    at which the table is compacted never change the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partial: Callable[[DataFrame], DataFrame],
        reduce: Callable[[DataFrame], DataFrame],
        partial_schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self.partial = partial
        self.reduce = reduce
        self.partial_schema = partial_schema
        self.combine = combine

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Merge one batch of events; merging the same batch id again replaces it."""
        rows = self.partial(events).withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.batches_path)
        )
        upto = self._snapshot()[1]
        if batch_id <= upto:  # the snapshot holds the batch as it was before: fold all of them anew
            batches = self._read(self.batches_path, BATCH).where(F.col(BATCH) <= upto)
            self._save_snapshot(batches.drop(BATCH), upto)

    def _save_snapshot(self, partials: DataFrame, upto: int) -> None:
        (
            self.combine(partials).withColumn("upto", F.lit(upto).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("upto")
            .parquet(self.snapshots_path)
        )

    @property
    def batches_path(self) -> str:
        return os.path.join(self.path, "batches")

    @property
    def snapshots_path(self) -> str:
        return os.path.join(self.path, "snapshots")

    def _read(self, path: str, column: str) -> DataFrame | None:
        schema = StructType([*self.partial_schema.fields, StructField(column, LongType(), True)])
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _snapshot(self) -> tuple[DataFrame | None, int]:
        snaps = self._read(self.snapshots_path, "upto")
        if snaps is None:
            return None, -1
        latest = snaps.agg(F.max("upto")).first()[0]
        if latest is None:
            return None, -1
        return snaps.where(F.col("upto") == latest).drop("upto"), int(latest)

    def partials(self) -> DataFrame:
        """Partial rows: the latest snapshot plus every batch merged after it."""
        snapshot, upto = self._snapshot()
        batches = self._read(self.batches_path, BATCH)
        parts = [] if snapshot is None else [snapshot]
        if batches is not None:
            parts.append(batches.where(F.col(BATCH) > upto).drop(BATCH))
        if not parts:
            return self.spark.createDataFrame([], self.partial_schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self) -> int:
        """Fold the snapshot and all merged batches into a new snapshot.

        Reads then cost one pass over the snapshot plus the batches merged
        since, however many batches came before.  Returns the last batch id
        the snapshot covers (-1 when nothing was merged yet).
        """
        batches = self._read(self.batches_path, BATCH)
        if batches is None:
            return self._snapshot()[1]
        last = batches.agg(F.max(BATCH)).first()[0]
        if last is None:
            return self._snapshot()[1]
        if last > self._snapshot()[1]:
            self._save_snapshot(self.partials(), int(last))
        return int(last)

    def current(self) -> DataFrame:
        """The keyed table as of the last merged batch."""
        return self.reduce(self.partials())


def stream_into(
    table: BatchMergedTable, events: DataFrame, checkpoint: str, available_now: bool = True
):
    """Run a streaming DataFrame of events into ``table`` with exactly-once batches.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    writer = (
        events.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


# ---------------------------------------------------------------- last clicks
LAST_CLICK_PARTIAL = _schema("short_url_id bigint, uid bigint, last_at timestamp_ntz, visits bigint")


def last_click_partial(visits: DataFrame) -> DataFrame:
    return visits.groupBy("short_url_id", "uid").agg(
        F.max("visited_at").alias("last_at"), F.count(F.lit(1)).alias("visits")
    )


def last_click_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("short_url_id", "uid").agg(
        F.max("last_at").alias("last_at"), F.sum("visits").cast("bigint").alias("visits")
    )


def last_click_reduce(partials: DataFrame) -> DataFrame:
    latest = partials.groupBy("short_url_id", "uid").agg(
        F.max("last_at").alias("__last"), F.sum("visits").cast("bigint").alias("visits")
    )
    last_visit = local_time("__last")
    return latest.select(
        "short_url_id",
        "uid",
        last_visit.alias("last_visit"),
        F.to_date(last_visit).alias("date"),
        time_of_day(last_visit).alias("time"),
        "visits",
    )


def last_click_table(spark: SparkSession, path: str) -> BatchMergedTable:
    """Latest local-time visit and visit count per (short link, user)."""
    return BatchMergedTable(
        spark, path, last_click_partial, last_click_reduce, LAST_CLICK_PARTIAL, last_click_combine
    )


# ---------------------------------------------------------------- best status
BEST_STATUS_PARTIAL = _schema(
    "temp_id bigint, status int, uid bigint, channel string, store string, events bigint"
)

# Rank of a delivery status code: seen, delivered, sent, rejected, then anything else.
STATUS_CODE_RANK = {4: 4, 2: 3, 1: 2, 3: 1}


def _best_by_rank(rows: DataFrame, events: F.Column) -> DataFrame:
    rank = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in STATUS_CODE_RANK.items() for x in kv]), F.col("status")),
        F.lit(0),
    )
    best = F.min(F.struct((-rank).alias("r"), "uid", "channel", "store", "status"))
    return rows.groupBy("temp_id").agg(best.alias("__best"), events.alias("events")).select(
        "temp_id",
        F.col("__best.status").alias("status"),
        F.col("__best.uid").alias("uid"),
        F.col("__best.channel").alias("channel"),
        F.col("__best.store").alias("store"),
        F.col("events").cast("bigint").alias("events"),
    )


def best_status_partial(events: DataFrame) -> DataFrame:
    complete = events.where(
        F.col("status").isNotNull() & F.col("uid").isNotNull() & F.col("channel").isNotNull()
    )
    return _best_by_rank(complete, F.count(F.lit(1)))


def best_status_reduce(partials: DataFrame) -> DataFrame:
    return _best_by_rank(partials, F.sum("events"))


def best_status_table(spark: SparkSession, path: str) -> BatchMergedTable:
    """Most advanced complete delivery event and event count per message."""
    return BatchMergedTable(
        spark, path, best_status_partial, best_status_reduce, BEST_STATUS_PARTIAL, best_status_reduce
    )


# ---------------------------------------------------------------- content reach
REACH_PARTIAL = _schema(
    "content_type string, type_id bigint, user_data_id bigint, activities bigint, last_activity_at timestamp_ntz"
)


def reach_table(spark: SparkSession, path: str, registry=None) -> BatchMergedTable:
    """Reach, popularity and last activity per content item."""
    from reachlens.plans.content import REGISTRY, registered_activities

    reg = registry or REGISTRY

    def partial(acts: DataFrame) -> DataFrame:
        return (
            registered_activities(acts, reg)
            .groupBy("content_type", F.col("activity_page_id").alias("type_id"), "user_data_id")
            .agg(F.count(F.lit(1)).alias("activities"), F.max("activity_at").alias("last_activity_at"))
        )

    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("content_type", "type_id").agg(
            F.countDistinct("user_data_id").alias("reach"),
            F.sum("activities").cast("bigint").alias("popularity"),
            F.max("last_activity_at").alias("last_activity_at"),
        )

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("content_type", "type_id", "user_data_id").agg(
            F.sum("activities").cast("bigint").alias("activities"),
            F.max("last_activity_at").alias("last_activity_at"),
        )

    return BatchMergedTable(spark, path, partial, reduce, REACH_PARTIAL, combine)


# ---------------------------------------------------------------- daily link visits
DAILY_PARTIAL = _schema("short_url_id bigint, local_day date, uid bigint, visits bigint")


def daily_visits_partial(visits: DataFrame) -> DataFrame:
    return visits.groupBy("short_url_id", F.to_date(local_time("visited_at")).alias("local_day"), "uid").agg(
        F.count(F.lit(1)).alias("visits")
    )


def daily_visits_combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("short_url_id", "local_day", "uid").agg(F.sum("visits").cast("bigint").alias("visits"))


def daily_visits_reduce(rows: DataFrame) -> DataFrame:
    real_user = F.when(F.col("uid") != 0, F.col("uid"))
    return rows.groupBy("short_url_id", "local_day").agg(
        F.sum("visits").cast("bigint").alias("visits"),
        F.countDistinct(real_user).alias("visitors"),
    )


def daily_visits_table(spark: SparkSession, path: str) -> BatchMergedTable:
    """Visits and distinct real visitors per (short link, local day); late visits
    update the day they belong to."""
    return BatchMergedTable(
        spark, path, daily_visits_partial, daily_visits_reduce, DAILY_PARTIAL, daily_visits_combine
    )


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)
