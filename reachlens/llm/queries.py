"""Each operator over the corpus tables of one folder: `documents`, `labels`, `benchmark`, `pages`,
`embeddings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlens.llm import bpe, decontamination, exact_dedup, golay_dedup, jaccard_join, language_id, line_dedup, secret_scan, suffix_dedup
from reachlens.llm import token_alignment, toxicity, vector_codes


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labelled ones that are not held out."""
    return toxicity.document_toxicity(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of 85 % or more between their word 4-grams."""
    return jaccard_join.similarity_classes(_read(spark, folder, "documents"), words=4, percent=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_read(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item."""
    return decontamination.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with trigrams learned from the documents."""
    return language_id.page_languages(_read(spark, folder, "pages"), _read(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.token_digests(_read(spark, folder, "documents"), bpe.load_vocabulary())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that earlier documents hold."""
    return suffix_dedup.without_repeats(_read(spark, folder, "documents")).drop("kept")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secret_scan.secret_report(_read(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat or resemble an earlier line."""
    return line_dedup.without_repeated_lines(_read(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return token_alignment.alignment_report(_read(spark, folder, "documents"), *token_alignment.load_tokenizers())


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by fingerprints that differ in three bits at most."""
    return golay_dedup.near_duplicates(_read(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the digest of the codebooks."""
    return vector_codes.code_report(_read(spark, folder, "embeddings"))
