"""Which documents a search for near duplicates moves and compares."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from reachlens.llm import jaccard_join
from reachlens.llm.key_filter import with_possible_match


def invented(rng: random.Random, words: int) -> list[str]:
    return [f"{rng.getrandbits(40):x}" for _ in range(words)]


def test_only_texts_that_share_enough_are_compared(spark, monkeypatch):
    rng, compared = random.Random(3), []
    quote = invented(rng, 40)
    texts = [invented(rng, 400) + quote for _ in range(200)] + [invented(rng, n) for n in (3, 30, 70, 400)]
    near = [[*text[:-1], "changed"] for text in texts[-3:]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts + near)], "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "saved", lambda frame: compared.append(frame.cache()) or compared[-1])
    linked = {r.node: r.component for r in jaccard_join.linked_documents(docs).collect()}
    assert linked == {204: 201, 205: 202, 206: 203}
    assert max(frame.count() for frame in compared if frame.columns == ["set", "text"]) == 6


def test_rows_without_a_match_are_told_apart(spark):
    rows, keys = spark.range(20_000), spark.range(5, 20_000, 1000)
    marked = with_possible_match(rows, keys.union(keys), "id")
    possible = {r.id for r in marked.where("may_match").collect()}
    assert marked.count() == 20_000 and {r.id for r in keys.collect()} <= possible and len(possible) < 40


def test_documents_that_stay_keep_their_order(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(0, 3000, numPartitions=1).select(F.col("id").alias(corpus_pipeline.ROW), F.struct("id").alias("document"))
        kept = [r.id for r in corpus_pipeline._without(rows, rows.where("document.id = 7")).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == [k for k in range(3000) if k != 7]
