"""Finds documents that hold a copy of a benchmark item, also an edited or paraphrased one.

A copy that scores MIN_SCORE has few enough edits to leave a known number of the item's n-grams whole.  So
some of an item's rarest n-grams, its seeds, must turn up in any copy of it.  Seeds, marked in a bit table of
fixed size, pick the passages of the corpus that may hold an item.  An item and a passage that share enough
seeds are aligned word by word (Smith-Waterman).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.shared_storage import saved
from reachlens.llm.textbytes import row_blocks, shingles, utf8, word_hashes

#: Words of an n-gram.  Edits of an item with up to SHORT_ITEM words may leave no run of LONG_SEED words whole,
#: but always one of SHORT_SEED.
SHORT_SEED, LONG_SEED, SHORT_ITEM = 2, 3, 10
#: Items with fewer words can't tell a copy from chance within a text; they match a text that says nothing else.
LEAST_WORDS = 3
#: A copy: the alignment's score is at least this share of what the item scores with itself.
MIN_SCORE = 0.6
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
#: Bits of the table that marks benchmark n-grams; two bits stand for each.
TABLE_BITS = 24

#: Punctuation parts words and does not count.
WORDS_ONLY = np.arange(256, dtype=np.uint8)
WORDS_ONLY[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def text_words(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    data, starts = utf8(column)
    for i, j in row_blocks(starts):
        words, _, before = word_hashes(WORDS_ONLY[data[starts[i] : starts[j]]], starts[i : j + 1] - starts[i])
        yield from np.split(words, before[1:-1])


def whole_text(words: np.ndarray) -> np.ndarray:
    """The n-gram that stands for a text of fewer than LEAST_WORDS words; no part of a longer text equals it."""
    return ~shingles(words, LEAST_WORDS)


def item_grams(words: np.ndarray) -> tuple[np.ndarray, int]:
    """The n-grams of an item, and how many of them any copy has, too.

    A copy with m equal words and e edits scores m - e, and its equal words stand in e + 1 runs at most.
    """
    if len(words) < LEAST_WORDS:
        return whole_text(words), 1
    width = SHORT_SEED if len(words) <= SHORT_ITEM else LONG_SEED
    score = int(np.ceil(MIN_SCORE * len(words) - 1e-9))
    left = min(m - (width - 1) * (m - score + 1) for m in (score, len(words)))
    return shingles(words, width), max(1, left)


def _item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = list(text_words(batch.column(1)))
        grams, common = zip(*map(item_grams, words), strict=True) if words else ((), ())
        lists = pa.list_(pa.int64())
        columns = [pa.array([w.view(np.int64) for w in part], lists) for part in (words, grams)]
        yield pa.record_batch([batch.column(0), *columns, pa.array(common, pa.int32())], ["item_id", "item_words", "grams", "common"])


def rare_seeds(items: DataFrame) -> DataFrame:
    """item, gram and `need` for the seeds of each item: its n-grams that the fewest items have.

    Of an item's n-grams, `common` are in any copy.  Leaving out the most frequent ones, fewer than
    `common`, still leaves `need` that a copy must have.
    """
    grams = items.select("item", "common", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    often = grams.groupBy("gram").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("item").orderBy("often", "gram"))
    need = F.ceil(F.col("common") / 2)
    ranked = grams.join(often, "gram").select("item", "gram", need.alias("need"), "size", "common", place.alias("place"))
    return ranked.where(F.col("place") <= F.col("size") - F.col("common") + F.col("need")).select("item", "gram", "need")


def marked_grams(grams: DataFrame) -> np.ndarray:
    """A table of 2**TABLE_BITS bits in which two are set for each n-gram in column `gram`."""
    slots = grams.select(F.explode(F.array(F.col("gram"), F.shiftright("gram", TABLE_BITS))).alias("part"))
    slot = F.col("part").bitwiseAND((1 << TABLE_BITS) - 1) + 1
    parts = slots.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(row.bits, np.uint8)
        table[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    return np.unpackbits(table, bitorder="little").astype(bool)


def _passages(shared, longest: int) -> Callable:
    """Task that cuts out the words around marked n-grams, as far as an item may reach."""

    reach = longest + longest // 2  # a copy with added words is longer than its item

    def marked(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << TABLE_BITS) - 1)
        hits = np.flatnonzero(table[grams & mask])
        return hits[table[(grams[hits] >> np.uint64(TABLE_BITS)) & mask]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for doc_id, words in zip(batch.column(0).to_pylist(), text_words(batch.column(1)), strict=True):
                if not len(words):
                    continue
                kinds = [whole_text(words)] if len(words) < LEAST_WORDS else [shingles(words, n) for n in (SHORT_SEED, LONG_SEED)]
                places = [marked(table, grams) for grams in kinds]
                found = np.concatenate([grams[at] for grams, at in zip(kinds, places, strict=True)])
                hits = np.concatenate(places)
                if not len(hits):
                    continue
                order = np.argsort(hits, kind="stable")
                hits, found = hits[order], found[order]
                cuts = np.flatnonzero(np.diff(hits) > 2 * longest) + 1
                for group, seeds in zip(np.split(hits, cuts), np.split(found, cuts), strict=True):
                    start = max(0, int(group[0]) - reach)
                    row = (doc_id, start, words[start : int(group[-1]) + reach + LONG_SEED], np.unique(seeds))
                    for column, value in zip(out, row, strict=True):
                        column.append(value.view(np.int64) if isinstance(value, np.ndarray) else value)
            kinds = (batch.column(0).type, pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.record_batch(list(map(pa.array, out, kinds)), ["doc_id", "start", "words", "grams"])

    return run


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, over the item's score with itself."""
    slope = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        step = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        row = np.concatenate([[0.0], np.maximum(step, 0)])
        row = np.maximum.accumulate(row + slope) - slope  # gaps in the item
        best = max(best, float(row.max()))
    return best / (MATCH * len(item))


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = []
        for item, passage in zip(batch.column(2), batch.column(3), strict=True):
            item, passage = item.values.to_numpy(), passage.values.to_numpy()
            # No alignment scores more than the words that the passage has, too.
            most = np.isin(item, passage).sum() / len(item)
            scores.append(alignment_score(item, passage) if most >= MIN_SCORE else 0.0)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], ["doc_id", "item_id", "score"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and score for each benchmark item that a document holds a copy of.

    `docs` has doc_id and text, `benchmark` item_id and text.  Null and empty texts match nothing, and so do
    rows without doc_id; of rows that repeat an id, the best score counts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.mapInArrow(_item_words, "item_id long, item_words array<long>, grams array<long>, common int")
    items = saved(items.where(F.size("item_words") > 0).withColumn("item", F.monotonically_increasing_id()))
    seeds = saved(rare_seeds(items))
    longest = items.agg(F.max(F.size("item_words"))).first()[0] or 0
    table = docs.sparkSession.sparkContext.broadcast(marked_grams(seeds))
    passages = docs.mapInArrow(
        _passages(table, longest), "doc_id long, start long, words array<long>, grams array<long>"
    )
    passages = saved(passages)
    found = passages.select("doc_id", "start", F.explode("grams").alias("gram")).join(seeds, "gram")
    pairs = found.groupBy("doc_id", "start", "item", "need").count().where("count >= need").select("doc_id", "start", "item")
    pairs = pairs.join(passages.drop("grams"), ["doc_id", "start"]).join(items.select("item", "item_id", "item_words"), "item")
    scored = pairs.select("doc_id", "item_id", "item_words", "words").mapInArrow(_align, "doc_id long, item_id long, score double")
    return scored.where(F.col("score") >= MIN_SCORE).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of `docs`: doc_id, contaminated, n_items (benchmark items it holds), and item_id and
    score of the closest one (the smallest item_id among ties), null if there is none."""
    best = benchmark_matches(docs, benchmark).groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max(F.struct("score", (-F.col("item_id")).alias("order"))).alias("best")
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(best, "doc_id", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        (-F.col("best.order")).alias("item_id"),
        F.col("best.score").alias("score"),
    )
