"""Exact deduplication of texts by Grace hashing.

Each task first merges the copies among its own rows, so a text that a third of all rows share
crosses the network once per task.  What is left is shuffled by hash.  A task that gets more than
fits its memory splits the rows by further hash bits into spill files, again and again, until each
bucket fits an open-addressing table, which compares complete texts.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.textbytes import prefix_hashes, row_blocks, span_hashes, utf8

#: Bytes of text that one table in memory may hold.
TABLE_BYTES = 48 << 20
#: Hash bits that choose a spill file, at each level.
SPLIT_BITS = 4

DISTINCT = pa.schema([("hash", pa.int64()), ("text", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
GROUPS = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


class TextTable:
    """Open-addressing hash table from whole texts to their largest id and number of rows."""

    def __init__(self) -> None:
        self.slots = np.full(1 << 10, -1, np.int64)
        self.hashes: list[int] = []
        self.texts: list[str] = []
        self.keep: list[int | None] = []
        self.sizes: list[int] = []
        self.bytes = 0

    def add(self, hashed: int, text: str, keep: int | None, size: int) -> None:
        mask = len(self.slots) - 1
        at = hashed & mask
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == hashed and self.texts[entry] == text:
                self.sizes[entry] += size
                if keep is not None and (self.keep[entry] is None or keep > self.keep[entry]):
                    self.keep[entry] = keep
                return
            at = (at + 1) & mask
        self.slots[at] = len(self.texts)
        self.hashes.append(hashed)
        self.texts.append(text)
        self.keep.append(keep)
        self.sizes.append(size)
        self.bytes += len(text) + 150
        if 2 * len(self.texts) > len(self.slots):
            self._grow()

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, np.int64)
        mask = len(self.slots) - 1
        for entry, hashed in enumerate(self.hashes):
            at = hashed & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = entry

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch([self.hashes, self.texts, self.keep, self.sizes], schema=DISTINCT)


def text_hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole text, as signed integers."""
    data, starts = utf8(column)
    out = np.empty(len(starts) - 1, np.uint64)
    for i, j in row_blocks(starts):
        at = starts[i : j + 1] - starts[i]
        out[i:j] = span_hashes(prefix_hashes(data[starts[i] : starts[j]]), at[:-1], at[1:])
    return out.view(np.int64)


def merge_local_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of the task, or of each part of it that fits the table."""
    table = TextTable()
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for hashed, text, doc_id in zip(text_hashes(texts).tolist(), texts.to_pylist(), ids, strict=True):
            table.add(hashed, text or "", doc_id, 1)
            if table.bytes > TABLE_BYTES:
                yield table.batch()
                table = TextTable()
    yield table.batch()


def _spill(batches: Iterable[pa.RecordBatch], level: int, folder: str) -> list[str]:
    """Deals rows into one file per value of the level's hash bits."""
    paths = [os.path.join(folder, f"{level}-{k}") for k in range(1 << SPLIT_BITS)]
    files = [pa.ipc.new_stream(path, DISTINCT) for path in paths]
    for batch in batches:
        # The low bits place rows in the table and the shuffle mixes all bits: split by the high ones.
        bucket = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - SPLIT_BITS * (level + 1))
        bucket = (bucket & np.uint64((1 << SPLIT_BITS) - 1)).astype(np.int64)
        for k in np.unique(bucket):
            files[k].write_batch(batch.filter(pa.array(bucket == k)))
    for file in files:
        file.close()
    return paths


def _stored(path: str) -> Iterator[pa.RecordBatch]:
    with pa.ipc.open_stream(path) as stream:
        yield from stream
    os.unlink(path)


def merge_bucket(batches: Iterable[pa.RecordBatch], level: int = 0, budget: int = TABLE_BYTES) -> Iterator[pa.RecordBatch]:
    """Merges equal texts among all batches, within the memory budget; splits what exceeds it."""
    table, rest = TextTable(), iter(batches)
    for batch in rest:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            table.add(*row)
        if table.bytes > budget and SPLIT_BITS * (level + 1) < 60:
            with tempfile.TemporaryDirectory() as folder:

                def everything(first: pa.RecordBatch = table.batch()) -> Iterator[pa.RecordBatch]:
                    yield first
                    yield from rest

                del table
                for path in _spill(everything(), level, folder):
                    yield from merge_bucket(_stored(path), level + 1, budget)
            return
    if table.texts:
        yield table.batch()


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in merge_bucket(batches):
        names = [hashlib.sha256(text.encode()).hexdigest() for text in batch.column(1).to_pylist()]
        yield pa.record_batch([pa.array(names, pa.string()), batch.column(2), batch.column(3)], schema=GROUPS)


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: `text_sha256`, `keep_id` (the largest doc_id), `group_size`."""
    distinct = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        merge_local_copies, "hash long, text string, keep_id long, group_size long"
    )
    return distinct.repartition("hash").mapInArrow(_groups, "text_sha256 string, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  Null texts count as empty; texts are
    equal when all their bytes are.  The largest doc_id of a group stays; rows that repeat it stay
    with it.  A null doc_id stays only where its group has no other.  Other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("text_sha256"),
    )
    return rows.join(text_groups(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
