"""Near-duplicate documents: SimHash fingerprints that differ in a few bits, found through Golay codewords.

A fingerprint has four segments of 16 bits.  Where two fingerprints differ in at most three bits, some
segment is equal in both and the segment after it (after the last comes the first) differs in one bit at
most.  The Golay code corrects that bit: its 4,096 codewords lie so that every 23-bit word is within
three bits of exactly one, and if two words differ in one bit, the codeword nearest to one of them is
within four bits of the other.  So each fingerprint is filed under its equal segment with the nearest
codeword of the next, and looked up with all (one or six) codewords within four bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.components import components
from reachlens.llm.shared_storage import saved

#: Fingerprints link when they differ in at most so many bits; the keys are made for this number.
DISTANCE = 3
SEED = 42
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code of 23 bits.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a whole text: a bit is 1 if it is in over half of the hashes of its word shingles,
    repeats included.  A-Z count as a-z; fewer words form one shingle, no words give 0."""
    data, at, total = (text or "").encode(), 0, 0
    votes, before = np.zeros(64, np.int64), []
    while at < len(data):
        gap = SPACE.search(data, at + PIECE)
        end = gap.start() if gap else len(data)
        before += data[at:end].lower().split()
        if len(before) >= words:
            votes, total = votes + _votes(before, words), total + len(before) - words + 1
            before = before[len(before) - words + 1 :]
        at = end
    if before and not total:
        votes, total = _votes(before, len(before)), 1
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.int64)[0])


def _votes(words: list[bytes], n: int) -> np.ndarray:
    """How many hashes of the n-word shingles have each bit."""
    joined, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    spans = zip((ends - size)[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and `fingerprint` (64 bits as a signed number) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py(), words) for text in batch.column(1)], pa.int64())
            yield pa.record_batch([batch.column(0), found], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Words of 23 bits modulo the generator: 0 for codewords, else it tells which bits are wrong."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ GENERATOR << bit - 11, words)
    return words


@lru_cache(maxsize=1)
def codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each 16-bit segment, filled up with zeros to 23 bits: the number of the nearest codeword, and
    the numbers of all codewords within four bits, the nearest first, -1 where there are fewer than six."""
    code = np.arange(4096) << 11
    code |= _remainder(code)
    heavy = code[np.bitwise_count(code) == 7]
    errors = np.arange(1 << 23)
    errors = errors[np.bitwise_count(errors) <= 3]
    error, others = np.zeros(2048, np.int64), np.full((2048, 5), -1)
    syndrome = _remainder(errors)
    error[syndrome] = errors
    for at, wrong in zip(syndrome.tolist(), errors.tolist(), strict=True):
        if wrong.bit_count() == 3:
            others[at] = heavy[heavy & wrong == wrong]
    segment = np.arange(1 << 16) << 7
    at = _remainder(segment)
    nearest = segment ^ error[at]
    near = np.where(others[at] < 0, -1, (nearest[:, None] ^ others[at]) >> 11)
    return nearest >> 11, np.column_stack([nearest >> 11, near])


def segment_keys(prints: np.ndarray, all_near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, and the position of the fingerprint that each belongs to.
    `all_near`: keys to look up, else keys to file under."""
    segments = prints.view(np.uint16).reshape(-1, 4).astype(np.int64)
    nearest, near = codewords()
    table = near if all_near else nearest[:, None]
    found = [(k << 28 | segments[:, k, None] << 12) + table[segments[:, (k + 1) % 4]] for k in range(4)]
    there = np.concatenate([table[segments[:, (k + 1) % 4]] >= 0 for k in range(4)], axis=1)
    owner = np.broadcast_to(np.arange(len(prints))[:, None], there.shape)
    return np.concatenate(found, axis=1)[there], owner[there]


def _keyed(prints: DataFrame, all_near: bool, name: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys, owner = segment_keys(values, all_near)
            yield pa.record_batch([pa.array(keys), pa.array(values[owner])], ["key", name])

    return prints.select("fingerprint").mapInArrow(run, f"key long, {name} long")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """a and b: all pairs of different fingerprints within `DISTANCE` bits; a pair may come several times.
    `prints` has each fingerprint once, so none has more than 43,744 partners however many documents there are."""
    filed, sought = _keyed(prints, False, "a"), _keyed(prints, True, "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE
    return filed.join(sought, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """One row per row of `docs`: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links between fingerprints, its own included.

    Null texts count as empty; all texts without words have fingerprint 0 and link like others.  Rows
    that repeat a doc_id are judged each by its own text.  Rows without doc_id link as well but never
    give their id; component_id is null where no row reachable has one.  Other columns are ignored.
    """
    prints = saved(fingerprints(docs, words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    groups = components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    linked = saved(distinct.join(groups, "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("least").alias("smallest"))
    classes = distinct.join(linked.join(smallest, "component").select("fingerprint", "smallest"), "fingerprint", "left")
    classes = classes.select("fingerprint", F.coalesce("smallest", "least").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(classes, "fingerprint").select("doc_id", digits, "component_id")
