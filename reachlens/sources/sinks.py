"""Writing stage tables and reports.

Stage tables are Parquet directories partitioned by ``period``.  Every write
goes to a new folder, so files that an earlier result is read from stay;
reading a stage table back cuts the lineage, so a lost executor recomputes from
the saved table, not from the raw sources.  Zstandard takes about a third less
room for them than Spark's usual codec.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# CSV options under which any text survives a round trip: quotes doubled
# rather than backslash-escaped, white space kept, multi-line values quoted.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

# Text shown for a missing value in the human-facing content report.
MISSING_TEXT = "not found"


def write_partitioned(df: DataFrame, path: str, partition_by: str = "period") -> int:
    """Write ``df`` into the new folder ``path`` partitioned by ``partition_by``; return the rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(partition_by).option("compression", "zstd").parquet(path)
    return int(obs.get["rows"])


def write_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as a Parquet table into the new folder ``path``; return the rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(path)
    return int(obs.get["rows"])


def write_csv_report(
    df: DataFrame,
    path: str,
    compression: str | None = None,
    null_text: str | None = None,
    order_by: list | None = None,
    partition_by: str | None = None,
    one_file: bool = False,
) -> None:
    """Write a headed CSV report into the new folder ``path``.

    Rows are range-partitioned in the report's order, so the files, read by
    name, are in order; a small report is one file.  ``null_text`` replaces
    nulls in columns of any type.  With ``partition_by``, the rows of each value
    of that column get a folder of their own.  With ``one_file``, one task copies
    the sorted ranges, one after the other, into a single file.
    """
    writer_df = df
    if null_text is not None:
        shown = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)).alias(c) for c in df.columns if c != partition_by]
        writer_df = df.select(*shown, *([partition_by] if partition_by else []))
    order = [*([partition_by] if partition_by else []), *(order_by or [])]
    if order:
        writer_df = writer_df.repartitionByRange(*order).sortWithinPartitions(*order)
    if one_file:
        writer_df = writer_df.coalesce(1)
    writer = writer_df.write.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def publish_csv(
    df: DataFrame,
    folder: str,
    file_name: str,
    compression: str | None = None,
    null_text: str | None = None,
    order_by: list | None = None,
) -> str:
    """Write ``df`` as one headed CSV file of exactly this name (``.gz`` added when
    compressed) in ``folder`` and return its path.

    The file is written beside its place and then renamed, so readers see the
    earlier file or the whole new one, never a part.  Works on every file system that
    Spark reaches.  Raises ``FileNotFoundError`` when no file came out.
    """
    spark = df.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    target = hadoop.Path(folder, file_name + (".gz" if compression == "gzip" else ""))
    draft = hadoop.Path(folder, f".draft-{uuid.uuid4().hex}")
    files = draft.getFileSystem(conf)
    try:
        write_csv_report(df, draft.toString(), compression, null_text, order_by, one_file=True)
        written = files.globStatus(hadoop.Path(draft, "part-*"))
        if not written:
            raise FileNotFoundError(f"nothing was written for {target}")
        replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(written[0].getPath(), target, replace)
    finally:
        files.delete(draft, True)
    return target.toString()


def read_csv_report(spark, path: str, schema) -> DataFrame:
    """Read a report written by :func:`write_csv_report` back with its schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
