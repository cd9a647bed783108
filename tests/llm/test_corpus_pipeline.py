"""The stages of the corpus pipeline on documents whose ids repeat or are missing."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

TEXT = " ".join(f"word{k}" for k in range(40))
OTHER, THIRD = "a text of its own that resembles no other one", "this one has neither an id nor a copy"
ITEM = "the quick brown fox jumps over the lazy dog while seven wizards boil green tea at dawn"


def left(spark, stage, rows, folder=""):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, unique_row_number string")
    kept = stage(spark, docs, str(folder))
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


@pytest.mark.parametrize(("stage", "stays"), [(corpus_pipeline.drop_exact_duplicates, 7), (corpus_pipeline.drop_near_duplicates, 3)])
def test_one_copy_stays(spark, stage, stays):
    rows = [(None, TEXT), (7, TEXT), (7, TEXT), (3, TEXT), (3, TEXT), (3, OTHER), (None, THIRD)]
    assert left(spark, stage, rows) == [(3, OTHER), (stays, TEXT), (None, THIRD)]
    assert left(spark, stage, [(None, TEXT), (None, TEXT)]) == [(None, TEXT)]


def test_benchmark_copies_go_by_row(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, ITEM), (1, f"see {ITEM}"), (1, OTHER), (None, OTHER)]
    assert left(spark, corpus_pipeline.drop_contaminated, rows, tmp_path) == [(1, OTHER), (None, OTHER)]


def test_all_stages_on_odd_rows(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    near = TEXT + " and one more"
    rows = [(1, TEXT), (2, TEXT), (3, near), (None, None), (5, ""), (6, ""), (7, OTHER), (7, THIRD), (None, ITEM), (9, "Ünïcode \n 東京")]
    tables = {
        "documents": (rows, "doc_id long, text string"),
        "labels": ([(1, 0), (7, 0)], "doc_id long, toxic int"),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    for name, (values, kinds) in tables.items():
        spark.createDataFrame(values, kinds).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = sorted(r.text for r in kept)
    assert texts == sorted(["", TEXT, OTHER, THIRD, "Ünïcode \n 東京"]) or texts == sorted(["", near, OTHER, THIRD, "Ünïcode \n 東京"])
    assert all(bool(r.ids) == bool(r.text) for r in kept)


def test_toxic_texts_go_by_row(spark, tmp_path):
    # Made-up words stand for insults.
    rng = random.Random(5)
    plain = ["".join(rng.choice(["la", "ne", "mi", "tor", "su", "pe"]) for _ in range(rng.choice([2, 3, 4]))) for _ in range(400)]

    def write(*extra):
        return " ".join([*rng.choices(plain, k=40), *extra, *rng.choices(plain, k=9)])

    learned = [(100 + k, write("grobwick") if k % 4 == 0 else write()) for k in range(300)]
    labels = [(k, int("grobwick" in text)) for k, text in learned]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    toxic, clean = write("grobwick"), write()
    rows = left(spark, corpus_pipeline.drop_toxic, [*learned, (None, toxic), (1, toxic), (1, clean), (None, clean)], tmp_path)
    assert [row for row in rows if (row[0] or 0) < 100] == [(1, clean), (None, clean)]
