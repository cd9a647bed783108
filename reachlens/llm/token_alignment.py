"""Aligning the tokens that two tokenizers make of the same texts.

Each text is cut into groups at the byte offsets where tokens of both end, and the two tokens that end a
group are linked.  Most groups hold one token of each with the same bytes, and a map from A's ids to B's
ids of the same bytes tells them by one lookup: they are counted in vectors as long as A's vocabulary.
Only the links of other groups are shuffled as pairs of ids.

Texts are encoded piece by piece: neither tokenizer joins a character and a blank after it, so what lies
between such places is encoded once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachlens.llm.bpe import byte_letters
from reachlens.llm.shared_storage import saved

#: Places where no token of either vocabulary crosses.
PART = re.compile(r"(?<=\S)(?= )")
#: Characters that are aligned at once, and the characters of parts that a worker remembers.
BLOCK, REMEMBERED = 1 << 20, 1 << 22
ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, same array<int>, same_n array<long>, other array<long>, other_n array<long>"


class Aligner:
    """Both tokenizers, and what they made of the parts of texts met so far."""

    def __init__(self, a: str, b: bytes) -> None:
        """`a`: content of a byte-level BPE tokenizer file (JSON); `b`: content of a SentencePiece model."""
        self.a, self.b = Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = byte_letters()
        self.a_bytes = [b""] * (1 + max(self.a.get_vocab(True).values()))
        for text, token in self.a.get_vocab(False).items():
            self.a_bytes[token] = bytes(map(letters.__getitem__, text))
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the second vocabulary has pieces that go on after a blank")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        by_bytes = {piece: k for k, piece in reversed(list(enumerate(self.b_bytes)))}
        #: B's id with the same bytes as each id of A, -1 for none.
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in self.a_bytes])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size, self.groups = 0, []
        self.n_a, self.n_b, self.links, self.first = array("q"), array("q"), array("q"), array("q", [0])

    def _learn(self, parts: list[str]) -> None:
        """Encodes and aligns parts of texts; those that either tokenizer changes get no groups."""
        blank = [self.b.piece_to_id("▁")]
        seconds = self.b.encode([part[1:] for part in parts], num_threads=1)
        for part, first, second in zip(parts, self.a.encode_batch(parts, add_special_tokens=False), seconds, strict=True):
            a, b, whole = first.ids, second if len(part) > 1 else blank, part.encode()
            groups = []
            if b"".join([self.a_bytes[k] for k in a]) == whole == b"".join([self.b_bytes[k] for k in b]):
                groups = self._groups(a, b)
            self.known[part] = len(self.groups)
            self.size += len(part)
            self.groups.append(";".join(groups))
            self.n_a.append(len(a))
            self.n_b.append(len(b))
            self.first.append(len(self.links))

    def _groups(self, a: list[int], b: list[int]) -> list[str]:
        """Each group as text; its link goes to `links`."""
        out, i, j, from_i, from_j, ahead = [], 0, 0, 0, 0, 0  # ahead: bytes that A's tokens reach beyond B's
        while i < len(a):
            if ahead <= 0:
                ahead += len(self.a_bytes[a[i]])
                i += 1
            while ahead > 0 and j < len(b):
                ahead -= len(self.b_bytes[b[j]])
                j += 1
            if not ahead:
                out.append(f"{','.join(map(str, a[from_i:i]))}|{','.join(map(str, b[from_j:j]))}")
                self.links.append(a[i - 1] * len(self.b_bytes) + b[j - 1])
                from_i, from_j = i, j
        return out

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For texts that start with a blank: a row each of the numbers of A tokens, B tokens and groups
        (all 0 if the tokens can't be aligned) and the groups as text; then, over all texts, the text
        and the two ids of each link, with how often they occur."""
        if self.size > REMEMBERED:
            self._forget()
        parts = [PART.split(text) for text in texts]
        new = {part for some in parts for part in some if part not in self.known}
        if new:
            self._learn(sorted(new))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64)
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(counts)
        first = np.frombuffer(self.first, np.int64)
        size = (first[1:] - first[:-1])[at]
        numbers = np.add.reduceat(np.column_stack([np.frombuffer(self.n_a, np.int64)[at], np.frombuffer(self.n_b, np.int64)[at], size]), ends - counts)
        whole = np.minimum.reduceat(size, ends - counts) > 0
        names = list(map(self.groups.__getitem__, at.tolist()))
        groups = [";".join(names[e - n : e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
        owner = np.repeat(np.repeat(np.arange(len(texts)), counts), size)
        place = np.repeat(first[at] - np.cumsum(size) + size, size) + np.arange(len(owner))
        links = np.frombuffer(self.links, np.int64)[place]
        del first
        ids = len(self.a_bytes) * len(self.b_bytes)
        links, times = np.unique((owner * ids + links)[whole[owner]], return_counts=True)
        return numbers * whole[:, None], groups, np.column_stack([links // ids, links % ids]), times


@lru_cache(maxsize=1)
def aligner(a: str, b: bytes) -> Aligner:
    """One for each worker, so that it keeps what it remembers between tasks."""
    return Aligner(a, b)


def _pieces(text: str) -> Iterator[str]:
    """A text with a blank before it, in pieces of about `BLOCK` characters that no token crosses."""
    text, at = " " + text, 0
    while at < len(text):
        cut = PART.search(text, at + BLOCK)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _blocks(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in _pieces(text) if text else ():
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
            if size >= BLOCK:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if rows:
        yield rows, pieces


def _aligned(texts: list[str], pair: Aligner) -> list[pa.Array]:
    """The columns of `ALIGNED` for some texts."""
    numbers, broken = np.zeros((len(texts), 3), np.int64), np.zeros(len(texts), bool)
    digests, found = [None] * len(texts), [np.empty((0, 3), np.int64)]
    for rows, pieces in _blocks(texts):
        some, groups, links, times = pair.align(pieces)
        rows = np.array(rows)
        np.add.at(numbers, rows, some)
        broken[rows[some[:, 2] == 0]] = True
        for row, group in zip(rows.tolist(), groups, strict=True):
            if digests[row] is None:
                digests[row] = hashlib.sha256(group.encode())
            else:
                digests[row].update(b";" + group.encode())
        found.append(np.column_stack([rows[links[:, 0]], links[:, 1], times]))
    numbers[broken] = 0
    links = np.concatenate(found)
    links = links[~broken[links[:, 0]]]
    a, b = np.divmod(links[:, 1], len(pair.b_bytes))
    same = pair.same[a] == b
    out = [pa.array(column) for column in numbers.T]
    out.append(pa.array(["" if d is None or bad else d.hexdigest() for d, bad in zip(digests, broken, strict=True)], pa.string()))
    for which, ids in ((same, a.astype(np.int32)), (~same, links[:, 1])):
        ends = pa.array(np.searchsorted(links[which, 0], np.arange(len(texts) + 1)), pa.int32())
        out += [pa.ListArray.from_arrays(ends, pa.array(ids[which])), pa.ListArray.from_arrays(ends, pa.array(links[which, 2]))]
    return out


def align_texts(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """doc_id and the columns of `ALIGNED`: numbers of tokens and groups, the digest of the groups, and the
    links of the text with how often each occurs: `same` (A's id, where B's has the same bytes) and
    `other` (A's id times the size of B's vocabulary, plus B's id)."""
    files = docs.sparkSession.sparkContext.broadcast((a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = aligner(*files.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                texts = [text.as_py() or "" for text in some.column(1)]
                yield pa.record_batch([some.column(0), *_aligned(texts, pair)], ["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def _same_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each id of A is linked with the id of the same bytes: a vector for each task, then their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy())
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["id", "n"])

    out = np.zeros(size, np.int64)
    for token, n in aligned.select("same", "same_n").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        out[token] = n
    return out


def alignment_report(docs: DataFrame, a: str, b: bytes) -> DataFrame:
    """How well the tokens of each text align.

    One row per row of `docs`: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair of
    ids is the most frequent one of its B id over all texts, ties included), count_sum (the links' counts
    over all texts, added up) and groups_sha256 (of `a1,a2|b1;a3|b2,b3`: ids of A and B by group).

    Null and empty texts, and texts that a tokenizer changes (their tokens' bytes are not those of the
    text after a blank), have zeros and an empty groups_sha256.  Rows that repeat a doc_id or have none
    get a row each, and repeated texts count each time.  Other columns are ignored.
    """
    pair = aligner(a, b)
    same, ids = pair.same, len(pair.b_bytes)
    aligned = saved(align_texts(docs, a, b).withColumn("row", F.monotonically_increasing_id()))
    links = F.explode(F.arrays_zip("other", "other_n")).alias("link")
    others = saved(aligned.select(links).groupBy(F.col("link.other").alias("pair")).agg(F.sum("link.other_n").alias("count")))
    count = _same_counts(aligned, len(same))
    highest = np.zeros(ids, np.int64)
    np.maximum.at(highest, same[same >= 0], count[same >= 0])
    for token, n in others.groupBy(F.col("pair") % ids).agg(F.max("count")).collect():  # at most one row for each id of B
        highest[token] = max(highest[token], n)
    best = (highest[same] == count).astype(np.int64)

    def tell_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = highest[batch.column(0).to_numpy() % ids] == batch.column(1).to_numpy()
            yield pa.record_batch([*batch.columns, pa.array(top.astype(np.int64))], ["pair", "count", "best"])

    def add_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, n = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            owner = np.repeat(np.arange(len(batch)), np.diff(batch.column(1).offsets.to_numpy()))
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], owner, n * best[token])
            np.add.at(sums[1], owner, n * count[token])
            yield pa.record_batch([batch.column(0), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    ranked = others.mapInArrow(tell_best, "pair long, count long, best long")
    irregular = aligned.select("row", links).select("row", F.col("link.other").alias("pair"), F.col("link.other_n").alias("n")).join(ranked, "pair")
    irregular = irregular.select("row", (F.col("n") * F.col("best")).alias("n_best"), (F.col("n") * F.col("count")).alias("count_sum"))
    regular = aligned.select("row", "same", "same_n").mapInArrow(add_same, "row long, n_best long, count_sum long")
    sums = regular.union(irregular).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def load_tokenizers(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """Contents of both files, by default from the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), encoding="utf-8") as first, open(os.path.join(folder, b), "rb") as second:
        return first.read(), second.read()
