"""Source tables by logical name.

A :class:`Sources` object maps each logical table name to a lazily read
``DataFrame``.  The same plans therefore run on Parquet extracts, on JDBC
reads or on small frames built in a test.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reachlens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table from ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A source table read as a stream of arriving Parquet files.

    ``<root>/<name>.parquet`` may be a directory that files arrive in, or a
    single file; written as a pattern, Spark's file system finds either, for
    plain paths and URIs alike.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root}/{{{name}.parquet}}")


class Sources(Mapping):
    """Logical table name -> DataFrame.

    Tables come from ``<root>/<name>.parquet`` (a file or a directory of
    Parquet files) unless given explicitly in ``frames``; explicit frames win,
    which is how tests and JDBC extracts are plugged in.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(name)
        return os.path.join(self.root, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path(name), name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def with_frames(self, **frames: DataFrame) -> Sources:
        """A copy with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Sources(self.spark, self.root, merged)

    @property
    def fingerprint(self) -> str:
        """Short stable tag of where the sources come from, used in stage paths."""
        import hashlib

        text = self.root or ",".join(sorted(self._frames))
        return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]
