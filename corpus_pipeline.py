"""From raw documents to training tokens, in stages that are each written and read again.

A stage takes the documents that its predecessor kept and the folder of the tables it may need
(`labels`, `benchmark`).  It decides on each row by itself, so doc_id may repeat or be null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import bpe, decontamination, exact_dedup, jaccard_join, toxicity
from reachlens.llm.key_filter import with_possible_match
from reachlens.llm.shared_storage import saved, stage_folder

#: Column that tells rows apart within a stage; all columns of a row travel beside it as one.
ROW = "unique_row_number"


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a number for each row, and their texts with that number as doc_id.  They are
    saved, since the numbers could change if they were computed again."""
    rows = saved(docs.select(F.monotonically_increasing_id().alias(ROW), F.struct("*").alias("document")))
    return rows, rows.select(F.col(ROW).alias("doc_id"), "document.text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for those rejected; only rows that may be among these are shuffled."""
    rejected = saved(rejected.select(ROW).distinct())
    marked = with_possible_match(rows, rejected, ROW)
    doubtful = marked.where("may_match").join(rejected, ROW, "left_anti")
    return marked.where("not may_match").select("document.*").union(doubtful.select("document.*"))


def _all_but_one(rows: DataFrame, groups: DataFrame, stays: Column) -> DataFrame:
    """The members of each group (columns ROW and `group`) but for the one that `stays` picks."""
    members = saved(groups.join(rows.select(ROW, "document.doc_id"), ROW))
    kept = members.groupBy("group").agg(stays.alias("stays")).select(F.col(f"stays.{ROW}").alias(ROW))
    return members.join(kept, ROW, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels.where(~toxicity.held_out()))
    # Whole rows take the place of doc_id, so each score comes back with its row.
    scores = toxicity.score_toxicity(docs.select(F.struct("*").alias("doc_id"), "text"), model)
    return scores.where(F.col("score") < toxicity.THRESHOLD).select("doc_id.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, with the largest doc_id."""
    rows, texts = _numbered(docs)
    copies = exact_dedup.exact_duplicates(texts).where("group_size > 1")
    groups = copies.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))
    return _without(rows, _all_but_one(rows, groups, F.max(F.struct("doc_id", ROW))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 % similarity of word 5-grams, with the smallest doc_id."""
    rows, texts = _numbered(docs)
    linked = jaccard_join.linked_documents(texts, words=5, percent=80)
    groups = linked.select(F.col("node").alias(ROW), F.col("component").alias("group"))
    groups = groups.union(groups.select("group", "group").distinct())
    return _without(rows, _all_but_one(rows, groups, F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    rows, texts = _numbered(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(rows, decontamination.benchmark_matches(texts, benchmark).withColumnRenamed("doc_id", ROW))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each document, with the text that they decode to."""
    return bpe.round_trip(docs, bpe.load_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the last one's rows."""
    folder = stage_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
