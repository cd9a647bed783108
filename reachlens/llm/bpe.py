"""Byte-pair encoding as a streaming transducer, and its decoder.

The encoding of a prefix ends in exactly one token that may follow the encoding of what stands
before it, so one pass from left to right finds it from the tokens that end at each byte.  A later
token reaches back at most as many bytes as the longest token has: that is the lookahead.  Once the
encodings of all prefixes within it go through one place, the tokens before that place are final;
they are emitted and forgotten, so memory stays constant however long a word is.
"""

from __future__ import annotations

import codecs
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into words, each encoded on its own (the pattern of byte-level BPE vocabularies).
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A place where words always part: longer texts are cut there and read piece by piece.
SAFE_CUT = regex.compile(r"(?<=[^\s]) (?=[\p{L}\p{N}])")
PIECE_CHARS = 1 << 16
#: Words and pairs remembered by a task before it starts afresh.
REMEMBERED = 600_000
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = {text: bytes(letters[c] for c in text) for text in spec["model"]["vocab"]}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*spec["model"]["vocab"].values(), *self.specials.values()])
        self.bytes = [b""] * size
        for text, token in spec["model"]["vocab"].items():
            self.bytes[token] = raw[text]
        for text, token in self.specials.items():
            self.bytes[token] = text.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(raw[a], raw[b]): rank for rank, (a, b) in enumerate(pairs)}
        made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        #: A token's right (left) edge through time: the pieces it held, each with the rank that ends it.
        self.right, self.left = {}, {}
        for token in sorted(raw.values(), key=len):
            rank, a, b = made.get(token, (NEVER, b"", b""))
            self.right[token] = ((token, NEVER), *((x, min(end, rank)) for x, end in self.right.get(b, ())))
            self.left[token] = ((token, NEVER), *((x, min(end, rank)) for x, end in self.left.get(a, ())))
        self.ids = {raw[text]: token for text, token in spec["model"]["vocab"].items() if merge_all(raw[text], self.ranks) == [raw[text]]}
        self.lookahead = max(map(len, self.ids))


def merge_all(word: bytes, ranks: dict[tuple[bytes, bytes], int]) -> list[bytes]:
    """The definition of the encoding: again and again merge the pair of least rank, from the left."""
    parts = [word[i : i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, at = min((ranks.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == NEVER:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Encoder(dict):
    """From words to their tokens; remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary, self.fits = vocabulary, {}
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.specials)) or r"(?!)")

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        out = tuple(self.transduce(word.encode()))
        if len(word) < 100:
            self[word] = out
        return out

    def _may_follow(self, a: bytes, b: bytes) -> bool:
        """Whether b can follow a: no merge across their border comes before either is complete."""
        if (a, b) not in self.fits:
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            self.fits[a, b] = self._compare(a, b)
        return self.fits[a, b]

    def _compare(self, a: bytes, b: bytes) -> bool:
        ranks, lefts = self.vocabulary.ranks, self.vocabulary.left[b]
        for x, x_end in self.vocabulary.right[a]:
            for y, y_end in lefts:
                if (x, y) in ranks and (rank := ranks[x, y]) < x_end and rank <= y_end:
                    return False
        return True

    def _short(self, word: bytes) -> list[int]:
        """The encoding of a word within the lookahead: the longest token that may follow each time,
        and a shorter one where that leads nowhere.  Only one sequence has all neighbours fitting."""
        ids, fits, size = self.vocabulary.ids, self.fits, len(word)
        out, dead, at, end, before = [], set(), 0, size, b""
        while at < size:
            while end > at:
                token = word[at:end]
                if token in ids and end not in dead:
                    fit = True if not at else fits.get((before, token))
                    if fit or fit is None and self._may_follow(before, token):
                        break
                end -= 1
            if end > at:
                out.append(token)
                at, end, before = end, size, token
            else:
                dead.add(at)
                at, end = at - len(out.pop()), at - 1
                before = out[-1] if out else b""
        return [ids[token] for token in out]

    def transduce(self, word: bytes) -> Iterator[int]:
        """The tokens of one word, each as soon as no later byte can change it."""
        ids, reach = self.vocabulary.ids, self.vocabulary.lookahead
        if len(word) <= reach:
            yield from self._short(word)
            return
        base, last = 0, [b""]  # last[k]: the final token of the encoding of word[:base + k]
        for end in range(1, len(word) + 1):
            for start in range(max(base, end - reach), end):
                token = word[start:end]
                if token in ids and (start == 0 or self._may_follow(last[start - base], token)):
                    last.append(token)
                    break
            if len(last) > 4 * reach:
                live = set(range(len(last) - reach, len(last)))
                while len(live) > 1:
                    live.add((at := max(live)) - len(last[at]))
                    live.remove(at)
                if (stable := live.pop()) > 0:
                    yield from self._back(last, stable)
                    base, last = base + stable, last[stable:]
        yield from self._back(last, len(last) - 1)

    def _back(self, last: list[bytes], at: int) -> list[int]:
        out = []
        while at > 0:
            out.append(self.vocabulary.ids[last[at]])
            at -= len(last[at])
        return out[::-1]

    def _plain(self, text: str, out: array) -> None:
        at = 0
        while at < len(text):
            cut = SAFE_CUT.search(text, at + PIECE_CHARS) if len(text) - at > PIECE_CHARS else None
            end = cut.start() if cut else len(text)
            out.extend(chain.from_iterable(map(self.__getitem__, WORDS.findall(text[at:end]))))
            at = end

    def encode(self, text: str, out: array | None = None) -> array:
        """Tokens of a whole text, added to `out`; the strings of special tokens stand for those tokens."""
        out, at = array("i") if out is None else out, 0
        for match in self.special.finditer(text):
            self._plain(text[at : match.start()], out)
            out.append(self.vocabulary.specials[match[0]])
            at = match.end()
        self._plain(text[at:] if at else text, out)
        return out


def decode(ids: Iterable[int], tokens: list[bytes]) -> str:
    """Text of a token sequence.  The decoder keeps the unfinished bytes of a character between
    tokens; bytes that form no character become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    out, ids = [], iter(ids)
    while piece := b"".join(tokens[i] for _, i in zip(range(4096), ids, strict=False)):
        out.append(machine.decode(piece))
    return "".join(out) + machine.decode(b"", True)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """From a tokenizer file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _encoded(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    """doc_id and ids of batches with doc_id and text, a thousand rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            some, ids, ends = batch.slice(at, 1000), array("i"), [0]
            for text in some.column(1):
                encoder.encode(text.as_py() or "", ids)
                ends.append(len(ids))
            values = pa.array(np.frombuffer(ids, np.int32) if ids else np.empty(0, np.int32))
            yield pa.record_batch([some.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The same batches with the text that the ids stand for."""
    for batch in batches:
        texts = [decode(row.values.to_numpy().tolist() if row.is_valid else (), tokens) for row in batch.column(1)]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def _kind(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and `ids`, the tokens of each whole text.  A null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))  # stays with the worker, and so does what it remembers
    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: _encoded(batches, shared.value), f"{_kind(docs)}, ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds `text`, decoded from `ids`, to doc_id and ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes)
    ids = encoded.select("doc_id", "ids")
    return ids.mapInArrow(lambda batches: _decoded(batches, shared.value), f"{_kind(encoded)}, ids array<int>, text string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, `ids` and `text`, decoded from the ids: both steps by the same worker."""
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, shared.value), shared.value.vocabulary.bytes)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"{_kind(docs)}, ids array<int>, text string")


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encodes and decodes each text: doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by
    commas) and decoded_sha256, by which a tokenized corpus can be checked."""
    return round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
