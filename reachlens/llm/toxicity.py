"""Toxicity scores from a support vector machine over a gapped-subsequence string kernel.

The kernel compares two words by the subsequences of four letters they share, within six letters, and
weighs each gap down; so `stupid` stays close to `stu.pid`, `stuxpid` and `s t u p i d`, and to unseen
endings of a known stem.  Landmark words (Nyström) turn the kernel into a few dozen features, on which
a linear machine is trained.  Since the kernel is a sum over subsequences, the trained machine is a
table with one weight per subsequence, which scores running text without comparing it to any word.

Labels are given for whole documents, so training looks for the words that explain them: first by how
much more often a four-letter string occurs in toxic documents, then by scoring clean documents with
the machine and adding the words that it wrongly finds worst.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reachlens.llm.textbytes import cut_long_rows, row_blocks, utf8

#: Labelled documents of each label that training reads at most, and landmarks at most.
SAMPLE_DOCS, LANDMARKS = 2_000, 96
LENGTH, SPAN, GAP_WEIGHT = 4, 6, 0.6
THRESHOLD = 0.7
BLANK, OTHER, DROP = 0, 27, 31

#: Offsets of the letters of a subsequence after its first, with the weight of their gaps.
SHAPES = [((0, *rest), GAP_WEIGHT ** (rest[-1] - LENGTH + 1)) for rest in combinations(range(1, SPAN), LENGTH - 1)]

#: A-Z as a-z, other letters and digits as one symbol each; punctuation inside a word is dropped.
SYMBOL = np.full(256, DROP, np.int32)
SYMBOL[[0x20, *range(0x09, 0x0E)]] = BLANK
SYMBOL[48:58] = OTHER
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[0xC0:] = OTHER  # first byte of a longer character; the rest of it is dropped


def symbols(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each text after a blank, and where each text starts.  Blanks between single letters go."""
    found = SYMBOL[data]
    keep = found != DROP
    before = np.concatenate([[0], np.cumsum(keep)])[starts]
    out = np.insert(found[keep], before[:-1], BLANK)
    firsts = before[:-1] + np.arange(len(before) - 1)
    blank = np.concatenate([[True, True], out == BLANK, [True, True]])
    alone = blank[2:-2] & blank[:-4] & blank[4:] & ~blank[1:-3] & ~blank[3:-1]
    alone[firsts] = False
    return out[~alone], firsts - np.concatenate([[0], np.cumsum(alone)])[firsts]


def subsequences(text: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each shape: the code of the subsequence that starts at each symbol, and its weight."""
    padded = np.concatenate([text, np.zeros(SPAN, text.dtype)])
    for offsets, weight in SHAPES:
        code = np.zeros(len(text), np.int32)
        for k in offsets:
            code = (code << 5) | padded[k : k + len(text)]
        yield code, weight


def word_scores(text: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the words (each with the blank before it) and the sum of their subsequences' weights,
    over the square root of the length, which stands for the norm of the word itself."""
    total = np.zeros(len(text), np.float32)
    for code, weight in subsequences(text):
        total += weight * table[code]
    begins = np.flatnonzero(text == BLANK)
    if not len(begins):
        return begins, total[:0]
    return begins, np.add.reduceat(total, begins) / np.sqrt(np.diff(begins, append=len(text)), dtype=np.float32)


def evidence(column: pa.Array, table: np.ndarray, hit: float) -> np.ndarray:
    """For each text: the highest word score, and the logarithms of the words that score `hit` or more
    and of all words."""
    data, starts = utf8(column)
    best, hits, words = np.zeros((3, len(starts) - 1))
    pieces, owner = cut_long_rows(data, starts)
    for i, j in row_blocks(pieces):
        text, firsts = symbols(data[pieces[i] : pieces[j]], pieces[i : j + 1] - pieces[i])
        begins, scores = word_scores(text, table)
        at = np.searchsorted(begins, firsts)
        np.maximum.at(best, owner[i:j], np.maximum.reduceat(scores, at))
        np.add.at(hits, owner[i:j], np.add.reduceat(scores >= hit, at, dtype=float))
        np.add.at(words, owner[i:j], np.diff(at, append=len(begins)))
    return np.stack([best, np.log1p(hits), np.log1p(words)], axis=1)


class Words:
    """Distinct words of labelled texts, with the subsequences of each."""

    def __init__(self, texts: list[str]) -> None:
        data, starts = utf8(pa.array(texts, pa.string()))
        text, firsts = symbols(data, starts)
        begins = np.flatnonzero(text == BLANK)
        doc = np.searchsorted(firsts, begins, "right") - 1
        raw, ends = text.astype(np.uint8).tobytes(), [*begins[1:].tolist(), len(text)]
        known: dict[bytes, int] = {}
        word = [known.setdefault(raw[a:b], len(known)) for a, b in zip(begins.tolist(), ends, strict=True)]
        self.words, self.pairs = list(known), np.unique(np.stack([doc, np.array(word, np.int64)]), axis=1)


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel of each word with each landmark, whose own length is scaled to one."""
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    parts = list(subsequences(text))
    out = np.zeros((len(words), len(landmarks)))
    for k, landmark in enumerate(landmarks):
        table = profile(landmark)
        out[:, k] = sum(weight * np.bincount(owner, table[code], len(words)) for code, weight in parts)
    return out / np.sqrt([[len(w)] for w in words])


def profile(word: bytes) -> np.ndarray:
    """Weight of each subsequence of one word; those that would leave the word have none."""
    table = np.zeros(1 << 5 * LENGTH, np.float32)
    text = np.frombuffer(word, np.uint8).astype(np.int32)
    for code, weight in subsequences(text):
        letters = np.stack([(code >> 5 * k) & 31 for k in range(LENGTH)])
        inside = (letters[:-1] != BLANK).all(0)  # a blank may only come first
        np.add.at(table, code[inside], weight)
    return table / max(np.sqrt((table**2).sum()), 1e-6)


def separate(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 1 / max((y > 0).sum(), 1), 1 / max((y < 0).sum(), 1)) * len(y) / 2
    weights, active = np.zeros(x.shape[1]), np.ones(len(y), bool)
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        scaled = x[active] * (cost * share[active])[:, None]
        weights = np.linalg.solve(ridge + scaled.T @ x[active], scaled.T @ y[active])
        now = y * (x @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


def without_repeats(texts: list[str]) -> list[str]:
    """Texts without the words that stand between the same two words in an earlier text, so that copies
    and shared passages count once."""
    seen: set[int] = set()
    out = []
    for text in texts:
        words = ["", *text.split(), ""]
        places = [hash(place) for place in zip(words, words[1:], words[2:], strict=False)]
        out.append(" ".join(word for word, place in zip(words[1:], places, strict=False) if place not in seen))
        seen.update(places)
    return out


def word_strings(words: Words) -> np.ndarray:
    """Each text with each five-symbol string of its words: columns of text, word and string code."""
    text = np.frombuffer(b"".join(words.words), np.uint8).astype(np.int32)
    owner = np.repeat(np.arange(len(words.words), dtype=np.int32), [len(w) for w in words.words])
    padded = np.concatenate([text, np.zeros(4, np.int32)])
    code = sum(padded[k : k + len(text)] << 5 * (4 - k) for k in range(5))
    inside = np.all([padded[k : k + len(text)] != BLANK for k in range(1, 5)], axis=0)
    owner, code = owner[inside], code[inside]
    first = np.searchsorted(owner, np.arange(len(words.words) + 1))
    doc, word = words.pairs.astype(np.int32)
    size = first[word + 1] - first[word]
    at = np.repeat((first[word] - np.cumsum(size) + size).astype(np.int32), size) + np.arange(size.sum(), dtype=np.int32)
    return np.stack([np.repeat(doc, size), np.repeat(word, size), code[at]])


def suspicious_words(toxic: Words, clean: Words) -> list[int]:
    """Words of toxic texts that hold a string too frequent there to be chance, surest first.

    A string counts once for each text and word that it stands in.  Words found are set aside before
    the next string is sought, so strings that are only parts of them raise no suspicion elsewhere.
    """
    strings, others = word_strings(toxic), word_strings(clean)
    share = strings.shape[1] / (strings.shape[1] + others.shape[1] + 1)
    codes, strings[2] = np.unique(strings[2], return_inverse=True)
    shared = others[2, np.isin(others[2], codes)]
    with_clean = np.bincount(np.searchsorted(codes, shared), minlength=len(codes))

    def surprise(counts: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio of the counts against the share of strings that toxic texts have."""
        both = np.maximum(counts + with_clean, 1)
        toxic_part = counts * np.log(np.maximum(counts, 1) / (both * share))
        clean_part = with_clean * np.log(np.maximum(with_clean, 1) / (both * (1 - share)))
        return np.where(counts > both * (1 + share) / 2, toxic_part + clean_part, 0)

    # With so many strings, one with a surprise below this is expected by chance alone.
    least = np.log(len(codes) + 1) + 2
    suspects = np.flatnonzero(surprise(np.bincount(strings[2], minlength=len(codes))) > least)
    strings = strings[:, np.isin(strings[2], suspects)]
    with_clean, codes, found = with_clean[suspects], codes[suspects], []
    strings[2] = np.searchsorted(suspects, strings[2])
    while strings.shape[1]:
        now = surprise(np.bincount(strings[2], minlength=len(codes)))
        if now.max() <= least:
            break
        words = np.unique(strings[1, strings[2] == np.argmax(now)])
        found += words.tolist()
        strings = strings[:, ~np.isin(strings[1], words)]
    return found


class ToxicityModel:
    """Subsequence weights, the word score that counts as a hit, and how evidence becomes a probability."""

    def __init__(self, table: np.ndarray, hit: float, weights: np.ndarray) -> None:
        self.table, self.hit, self.weights = table, hit, weights

    def probability(self, column: pa.Array) -> np.ndarray:
        z = evidence(column, self.table, self.hit) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a light ridge, by Newton steps; the last is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.02 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(x.shape[1]), slope)
    return weights


def fit(toxic_texts: list[str], clean_texts: list[str]) -> ToxicityModel:
    """Trains on whole labelled texts.  Without texts of both labels, or without words that tell them
    apart, every text gets the share of toxic ones."""
    share = (len(toxic_texts) + 1) / (len(toxic_texts) + len(clean_texts) + 2)
    prior = np.array([0, 0, 0, np.log(share / (1 - share))])
    nothing = ToxicityModel(np.zeros(1 << 5 * LENGTH, np.float32), 1.0, prior)
    if not toxic_texts or not clean_texts:
        return nothing
    toxic, clean = Words(without_repeats(toxic_texts)), Words(without_repeats(clean_texts))
    found = suspicious_words(toxic, clean)
    if not found:
        return nothing
    bad = [toxic.words[w] for w in found[:4000]]
    landmarks: list[bytes] = []
    likeness = np.zeros(len(bad))
    own = np.array([kernel([w], [w])[0, 0] for w in bad])
    while len(landmarks) < LANDMARKS and likeness.min() < 0.8:  # each time the word least like those chosen
        landmarks.append(bad[int(np.argmin(likeness))])
        likeness = np.maximum(likeness, kernel(bad, landmarks[-1:])[:, 0] / own)
    cells = np.unique(np.concatenate([np.flatnonzero(profile(w)) for w in landmarks]))
    profiles = np.stack([profile(w)[cells] for w in landmarks])
    values, vectors = np.linalg.eigh(profiles @ profiles.T)
    whiten = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    harmless = sorted(set(clean.words) - set(bad))
    text = np.frombuffer(b"".join(harmless), np.uint8).astype(np.int32)
    good = np.arange(0, len(harmless), max(1, len(harmless) // 4000))
    for _ in range(4):
        features = np.vstack([kernel(bad, landmarks), kernel([harmless[w] for w in good], landmarks)]) @ whiten
        weights = separate(features, np.repeat([1.0, -1.0], [len(bad), len(good)]))
        table = np.zeros(1 << 5 * LENGTH, np.float32)
        table[cells] = (whiten @ weights[:-1]) @ profiles
        good = np.union1d(good, np.argsort(-word_scores(text, table)[1])[:2000])
    hit = 0.9 * float(np.median(word_scores(np.frombuffer(b"".join(bad), np.uint8).astype(np.int32), table)[1]))
    seen = evidence(pa.array([*toxic_texts, *clean_texts], pa.string()), table, hit)
    return ToxicityModel(table, hit, logistic(seen, np.repeat([1.0, 0.0], [len(toxic_texts), len(clean_texts)])))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on up to SAMPLE_DOCS documents of each label, chosen by a hash of doc_id."""
    texts = []
    for toxic in (1, 0):
        chosen = labels.where(F.col("toxic") == toxic).select("doc_id").distinct()
        chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text")
        texts.append([row.text or "" for row in rows.collect()])
    return fit(*texts)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and `score` (0 to 1) for each row of `docs`, from its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(shared.value.probability(batch.column(1)))], ["doc_id", "score"])

    kind = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, kind)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, never used for training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from THRESHOLD on) for each document; trains on the
    labelled documents that are not held out."""
    scores = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
