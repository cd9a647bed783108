"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reachlens.storage import checkpoint_folder


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, computed now and read from a table on shared storage from now on."""
    spark = frame.sparkSession
    path = stage_folder(spark)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_folder(spark: SparkSession) -> str:
    """A new path on shared storage for the tables of one run."""
    return f"{checkpoint_folder(spark)}/{uuid.uuid4().hex}"
