"""Removal of long strings that an earlier document already holds, by sorted suffixes.

Every string of LENGTH bytes is owned by the least hash among its grams of GRAM bytes.  Equal strings
have equal owners, so only the suffixes that start at owners need sorting, a tenth of all or fewer.
A suffix row stands for a run of neighbouring strings with one owner.  Splitters sampled from the
corpus deal the rows to buckets by their leading bytes, and by the owner where many suffixes start alike;
each bucket sorts them key by key:

* a run whose whole text occurs in an earlier document is a repeat;
* a run whose owner has other texts around it elsewhere (the border of a passage) is undecided: its
  strings are looked up one by one, in a second and much smaller sort.

Each task first settles what its own documents decide, so a passage that a third of all documents hold
reaches its bucket once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.shared_storage import saved
from reachlens.llm.textbytes import BLOCK, mix, prefix_hashes, row_blocks, span_hashes, utf8

LENGTH, GRAM = 50, 24
#: Documents read for the splitters; any splitters give the same result, good ones give even buckets.
SPLITTER_SAMPLE = 2_000
#: Rows of a bucket.  A task that also holds texts gathers a fourth of them before it settles them.
ROWS_AT_ONCE = 1_500_000


def leading_bytes(data: np.ndarray, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The first four bytes of the suffixes at the given places, as numbers in the suffixes' order.  Bits of
    the owner's hash follow, so that a start that many suffixes share still falls apart into buckets."""
    lead = np.zeros(len(at), np.int64)
    for k in range(4):  # an owner has GRAM bytes, so these are in the data
        lead = lead << 8 | data[at + k]
    return lead << 31 | (owner >> np.uint64(33)).view(np.int64)


def owned_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one owner: the row, the first string's start, the number of
    strings, the owner's hash, the hash of the run's whole text and the place of the owner's suffix in the order."""
    places = len(data) - LENGTH + 1
    if places < 1:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64))
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = least = span_hashes(prefix, at, at + GRAM)
    width = 1
    while width < LENGTH - GRAM + 1:  # the least of ever wider windows, each from two narrower ones
        step = min(width, LENGTH - GRAM + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:places]
    valid = np.arange(places) + LENGTH <= starts[1:][row]
    change = np.ones(places, bool)
    change[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~valid[:-1]
    first = np.flatnonzero(change & valid)
    ends = np.flatnonzero(valid & np.append(change[1:] | ~valid[1:], True)) + 1
    owner, suffix, left = least[first], first.copy(), np.arange(len(first))
    while len(left := left[grams[suffix[left]] != owner[left]]):
        suffix[left] += 1
    runs = span_hashes(prefix, first, ends - 1 + LENGTH)
    return row[first], first - starts[row[first]], ends - first, owner, runs, leading_bytes(data, suffix, owner)


def first_holders(*keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts rows by the keys, one after the other, then by document.  Returns that order and, in it,
    the least document with the same keys."""
    order = np.lexsort((docs, *keys[::-1]))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]


def _sorted_columns(held: list[pa.RecordBatch], keys: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns of all batches, sorted by the first ones, then by document, the column after them; and
    the least document with the same keys.  Empties `held`, and holds one unsorted column more at a time."""
    columns = pa.Table.from_batches(held).columns
    held.clear()
    order, first = first_holders(*(column.to_numpy() for column in columns[:keys]), docs=columns[keys].to_numpy())
    return [columns.pop(0).to_numpy()[order] for _ in range(len(columns))], first


def _unsettled(batches: Iterable[pa.RecordBatch], held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes settled rows on as repeats, and puts the others into `held` for a comparison."""
    for batch in batches:
        settled = batch.column("settled")
        done = batch.filter(settled)
        if len(done):
            strings = done.column("strings") if "strings" in batch.schema.names else np.ones(len(done), np.int32)
            yield _runs(done.column("doc_id"), done.column("start"), strings, False)
        if len(done) < len(batch):
            held.append(batch.filter(pc.invert(settled)))


def _suffix_rows(splitters: np.ndarray) -> Callable:
    """Task that turns documents into rows for the buckets."""

    def settle(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        bucket, owner, run, doc, start, strings = map(np.concatenate, zip(*parts, strict=True))
        parts.clear()
        order, first = first_holders(owner, run, docs=doc)
        settled = np.empty(len(doc), bool)
        settled[order] = first < doc[order]
        # Settled rows need no comparison: deal them out evenly.
        bucket[settled] = doc[settled] % (len(splitters) + 1)
        columns = [bucket, owner.view(np.int64), run.view(np.int64), doc, start, strings, pa.array(settled)]
        return pa.record_batch(columns, ["bucket", "owner", "run", "doc_id", "start", "strings", "settled"])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            ids, base = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            data, starts = utf8(batch.column(1))
            for i, j in row_blocks(starts):
                block, at = data[starts[i] : starts[j]], starts[i : j + 1] - starts[i]
                row, start, strings, owner, run, lead = owned_runs(block, at)
                start += base[i:j][row]
                bucket = np.searchsorted(splitters, lead, "right").astype(np.int32)
                parts.append((bucket, owner, run, ids[i:j][row], start.astype(np.int32), strings.astype(np.int32)))
                rows += len(row)
                if rows > ROWS_AT_ONCE // 4:
                    yield settle(parts)
                    rows = 0
        if parts:
            yield settle(parts)

    return task


def _compare_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats and undecided runs of one bucket."""
    held: list[pa.RecordBatch] = []
    yield from _unsettled(batches, held)
    if not held:
        return
    (owner, run, doc, start, strings, _), first = _sorted_columns(held, 2)
    repeat = first < doc
    yield _runs(doc[repeat], start[repeat], strings[repeat], False)
    groups = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    size = np.diff(groups, append=len(owner))
    several = np.minimum.reduceat(run, groups) != np.maximum.reduceat(run, groups)
    several &= np.minimum.reduceat(doc, groups) != np.maximum.reduceat(doc, groups)
    border = np.repeat(several, size) & ~repeat
    yield _runs(doc[border], start[border], strings[border], True)


def _runs(doc: np.ndarray, start: np.ndarray, strings: np.ndarray, undecided: bool) -> pa.RecordBatch:
    flags = np.full(len(doc), undecided)
    return pa.record_batch([doc, start, strings, flags], ["doc_id", "start", "strings", "undecided"])


def _spans(batch: pa.RecordBatch, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and number of strings of each span that lies in the row's own text.  The last column has
    lists of (start, strings) for all texts of a doc_id, the one before it where the row's text begins."""
    column = batch.column(3)
    sizes = np.diff(np.append(column.offsets.to_numpy()[:-1], column.offsets[-1].as_py()))
    flat = column.flatten()
    row, (first, strings) = np.repeat(np.arange(len(column)), sizes), (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
    first = first - batch.column(2).to_numpy()[row]
    own = (first >= 0) & (first < np.diff(starts)[row])
    return row[own], first[own], strings[own]


def _single_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the undecided runs, settled among the documents of each batch."""
    for batch in batches:
        batch = batch.filter(batch.column(3).is_valid())
        data, starts = utf8(batch.column(1))
        row, first, strings = _spans(batch, starts)
        ids, base, found = batch.column(0).to_numpy(), batch.column(2).to_numpy(), []
        for i, j in row_blocks(starts):
            a, b = np.searchsorted(row, [i, j])
            count = strings[a:b]
            start = np.repeat(first[a:b] - np.cumsum(count) + count, count) + np.arange(count.sum())
            owner = np.repeat(row[a:b], count)
            at = start + starts[owner] - starts[i]
            text = span_hashes(prefix_hashes(data[starts[i] : starts[j]]), at, at + LENGTH)
            found.append((text.view(np.int64), ids[owner], (start + base[owner]).astype(np.int32)))
        if found:
            text, doc, start = map(np.concatenate, zip(*found, strict=True))
            order, holder = first_holders(text, docs=doc)
            text, doc, start = text[order], doc[order], start[order]
            settled = holder < doc
            text[settled] = mix(doc[settled].view(np.uint64)).view(np.int64)
            yield pa.record_batch([text, doc, start, pa.array(settled)], ["text", "doc_id", "start", "settled"])


def _compare_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    yield from _unsettled(batches, held)
    if not held:
        return
    (_, doc, start, _), first = _sorted_columns(held, 1)
    repeat = np.flatnonzero(first < doc)
    yield _runs(doc[repeat], start[repeat], np.ones(len(repeat), np.int32), False)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts, so that a task holds few texts twice."""
    for i, j in row_blocks(utf8(batch.column(1))[1], 8 * BLOCK):
        yield batch.slice(i, j - i)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the repeats from each text and describes what is left."""
    for batch in (part for whole in batches for part in _blocks(whole)):
        data, starts = utf8(batch.column(1))
        row, first, strings = _spans(batch, starts)
        ends = np.searchsorted(row, np.arange(len(batch) + 1))
        out = []
        for k in range(len(batch)):
            text, (a, b) = data[starts[k] : starts[k + 1]], ends[k : k + 2]
            if a == b:
                out.append((len(text), 0, 0, hashlib.sha256(text).hexdigest(), text.tobytes()))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, first[a:b], 1)
            np.add.at(edges, first[a:b] + strings[a:b] - 1 + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = text[~gone].tobytes()
            spans = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
            out.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(list(column), kind) for column, kind in zip(zip(*out, strict=True), CUT_TYPES, strict=True)] if out else [pa.array([], kind) for kind in CUT_TYPES]
        yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


CUT_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())


def sampled_splitters(rows: DataFrame) -> np.ndarray:
    """Leading bytes that deal all suffixes of the corpus to buckets of about ROWS_AT_ONCE rows."""
    total = max(rows.count(), 1)
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, total // SPLITTER_SAMPLE))) == 0)

    def leads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column(1))
            for i, j in row_blocks(starts):
                *_, lead = owned_runs(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
                yield pa.record_batch([lead], ["lead"])

    found = sample.mapInArrow(leads, "lead long")
    share = max(1, total // SPLITTER_SAMPLE)
    buckets = 1 + found.count() * share // ROWS_AT_ONCE
    if buckets == 1:
        return np.empty(0, np.int64)
    return np.unique(found.approxQuantile("lead", [k / buckets for k in range(1, buckets)], 0.2 / buckets)).astype(np.int64)


def _placed(rows: DataFrame) -> DataFrame:
    """The rows with `base`, which keeps different texts of one doc_id apart: their starts count on from text
    to text, as if they stood one after the other.  Only texts after the first are joined back."""
    text = F.xxhash64("text")
    texts = rows.where("doc_id is not null").select("doc_id", text.alias("hash"), F.octet_length("text").alias("bytes")).distinct()
    before = Window.partitionBy("doc_id").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    later = saved(texts.select("doc_id", "hash", F.sum("bytes").over(before).alias("base")).where("base > 0"))
    joined = rows.withColumn("hash", text).join(later, ["doc_id", "hash"], "left")
    return joined.select("doc_id", "text", F.coalesce("base", F.lit(0)).cast("long").alias("base"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Removes from each text every byte within a string of LENGTH bytes that also starts in a document
    with a smaller doc_id.

    Texts are taken as UTF-8 bytes, nulls as empty; strings never cross documents and are judged on the
    input, not on what is left.  Returns doc_id, n_bytes, n_removed, n_spans (unbroken removed parts),
    kept_sha256 and kept (binary, since a cut may split a character).  Rows with one doc_id lose nothing to
    each other, whether their texts are equal or not.  A row without doc_id neither loses nor causes anything.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = _placed(rows)
    named = rows.where("doc_id is not null")
    splitters = sampled_splitters(named)
    suffixes = named.mapInArrow(
        _suffix_rows(splitters), "bucket int, owner long, run long, doc_id long, start int, strings int, settled boolean"
    )
    kind = "doc_id long, start int, strings int, undecided boolean"
    buckets = suffixes.repartitionById(len(splitters) + 1, "bucket").drop("bucket")
    runs = saved(buckets.mapInArrow(_compare_suffixes, kind))

    def with_spans(spans: DataFrame) -> DataFrame:
        lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
        return rows.join(lists, "doc_id", "left")

    strings = with_spans(runs.where("undecided")).mapInArrow(
        _single_strings, "text long, doc_id long, start int, settled boolean"
    )
    repeats = runs.where("not undecided").union(strings.repartition("text").mapInArrow(_compare_strings, kind))
    return with_spans(repeats).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
