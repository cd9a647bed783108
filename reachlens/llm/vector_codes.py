"""Compressing vectors to a few bytes: one codebook entry for each part (product quantization).

Each task sorts the parts of its vectors along a Hilbert curve, so that neighbours in the order are
neighbours in space, and cuts the order into short blocks.  A block keeps its cells end to end, with the
box around them and their sum.  In each round, distances between boxes and codebook entries rule out the
entries that are nearest to no cell of a block.  Where one entry is left, the whole block is settled by
its sum; else exact integer distances to the entries left decide.  All arithmetic is in whole numbers, so
the result doesn't depend on the order of rows or tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.shared_storage import saved

#: Cells of a block, and the most components of the vectors that are sorted together.
BLOCK, CHUNK = 32, 1 << 20
#: Larger whole-number components could overflow 64-bit distances.
LARGEST = 1 << 26
CHUNKS = "ids binary, labels binary, cells binary, place binary, low binary, high binary, sums binary"


def curve_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along a Hilbert curve of points with whole coordinates of so many bits, a row each.
    Turns each coordinate's bits by what the coarser bits say, then reads all in Gray code."""
    axes = [column.copy() for column in points.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for k, axis in enumerate(axes):
            there = (axis >> bit & 1).astype(bool)
            swap = np.where(there, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(there, below, swap)
            if k:
                axis ^= swap
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    turn = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    position = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | (axis ^ turn) >> bit & 1
    return position


def sort_parts(vectors: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """`cells` of each part along the curve, the row (`place`) each came from, and the boxes and sums of blocks."""
    n, width = len(vectors), vectors.shape[1] // parts
    cells, used = vectors.reshape(n, parts, width).transpose(1, 0, 2), min(width, 16)
    bits = min(16, 62 // used)
    place = np.empty((parts, n), np.int32)
    for k, part in enumerate(cells[:, :, :used]):
        low, high = part.min(), part.max()
        place[k] = np.argsort(curve_positions((part - low) * ((1 << bits) - 1) // max(1, high - low), bits), kind="stable")
    cells = np.take_along_axis(cells, place[:, :, None], 1)
    starts = np.arange(0, n, BLOCK)
    boxes = {name: f.reduceat(cells, starts, axis=1) for name, f in (("low", np.minimum), ("high", np.maximum), ("sums", np.add))}
    return {"cells": cells.astype(np.int32), "place": place} | boxes


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each block (row) and entry (column): whether the entry may be nearest to a cell in the block's box."""
    below, above = low[:, None] - book, book - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return nearest <= farthest.min(1)[:, None]


def nearest_entries(cells: np.ndarray, listed: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each cell's nearest entry among those listed for its block; ties go to the lower index."""
    best, error = np.zeros(len(cells), np.int64), np.full(len(cells), np.iinfo(np.int64).max)
    for entry, blocks in enumerate(listed.T):
        rows = np.flatnonzero(np.repeat(blocks, BLOCK)[: len(cells)])
        distance = ((cells[rows] - book[entry]) ** 2).sum(1)
        closer = distance < error[rows]
        best[rows[closer]], error[rows[closer]] = entry, distance[closer]
    return best, error


def _unpack(row: dict, parts: int, width: int) -> dict[str, np.ndarray]:
    shapes = {"cells": (np.int32, width), "place": (np.int32, 0), "low": (np.int64, width), "high": (np.int64, width), "sums": (np.int64, width)}
    return {k: np.frombuffer(row[k], kind).reshape(parts, -1, *[size] * (size > 0)) for k, (kind, size) in shapes.items()}


def _moved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _unpack(row, parts, width)
                for k, book in enumerate(books):
                    cells = chunk["cells"][k].astype(np.int64)
                    listed = shortlists(chunk["low"][k], chunk["high"][k], book)
                    settled = listed.sum(1) == 1
                    sizes = np.minimum(BLOCK, len(cells) - BLOCK * np.arange(len(listed)))
                    np.add.at(sums[k], listed[settled].argmax(1), np.column_stack([chunk["sums"][k], sizes])[settled])
                    rows = np.repeat(~settled, BLOCK)[: len(cells)]
                    best, _ = nearest_entries(cells, listed & ~settled[:, None], book)
                    np.add.at(sums[k], best[rows], np.column_stack([cells[rows], np.ones(rows.sum(), np.int64)]))
        at = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(at), pa.array(sums.ravel()[at])], ["at", "amount"])

    narrow = chunks.select("cells", "place", "low", "high", "sums")
    total = np.zeros(parts * entries * (width + 1), object)  # Python's numbers don't overflow
    for at, amount in narrow.mapInArrow(run, "at long, amount long").groupBy("at").agg(F.sum(F.col("amount").cast("decimal(38,0)"))).collect():
        total[at] = int(amount)
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books).astype(np.int64)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The code of each vector, and the codebooks (part, entry, component) that the codes refer to.

    `vectors` has vec_id, embedding (an array of numbers) and label.  Components are multiplied by
    `scale` and rounded down.  The codebooks start from the vectors of least vec_id, and in each of
    `rounds` rounds every entry moves to the mean of the parts nearest to it; unused entries stay.
    The result has vec_id, label, code (two hex digits for each part) and error, the squared distance
    between the vector and what its code stands for.

    Left out are vectors that are null, hold null or non-finite components or ones beyond 2**26 after
    scaling, or differ in length from the vector of least vec_id.  That length must be a multiple of `parts`.  Vectors that
    repeat a vec_id get a row each; those without one come last when codebooks start.  Without any
    vector the result is empty.  Other columns are ignored.
    """
    x = F.col("embedding")
    fit = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double") * scale) < LARGEST, F.lit(False)))  # NaN is above all numbers
    kept = vectors.where(x.isNotNull() & (F.size(x) > 0) & fit).select("vec_id", "label", x.cast("array<double>").alias("embedding"))
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = kept.orderBy(*order).first()
    ids = [f"{name} {vectors.schema[name].dataType.simpleString()}" for name in ("vec_id", "label")]
    if first is None:
        return vectors.sparkSession.createDataFrame([], f"{', '.join(ids)}, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    length = len(first["embedding"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    books = np.array([row["embedding"] for row in kept.orderBy(*order).limit(entries).collect()])
    books = np.floor(books * scale).astype(np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(BLOCK, CHUNK // length)
        for batch in batches:
            for at in range(0, len(batch), rows):
                piece = batch.slice(at, rows)
                whole = np.floor(piece.column(2).flatten().to_numpy() * scale).astype(np.int64).reshape(-1, length)
                names = [_as_bytes(piece.column(k)) for k in (0, 1)]
                yield pa.record_batch([[v] for v in (*names, *(v.tobytes() for v in sort_parts(whole, parts).values()))], schema)

    schema = pa.schema([(name.split()[0], pa.binary()) for name in CHUNKS.split(", ")])
    chunks = saved(kept.mapInArrow(prepare, CHUNKS))
    for _ in range(rounds):
        books = _moved(chunks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _unpack(row, parts, length // parts)
                code, error = np.empty((chunk["place"].shape[1], parts), np.uint8), np.zeros(chunk["place"].shape[1], np.int64)
                for k, book in enumerate(books):
                    listed = shortlists(chunk["low"][k], chunk["high"][k], book)
                    best, distance = nearest_entries(chunk["cells"][k].astype(np.int64), listed, book)
                    code[chunk["place"][k], k] = best
                    error[chunk["place"][k]] += distance
                digits = code.tobytes().hex()
                codes = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                yield pa.record_batch([_from_bytes(row["ids"]), _from_bytes(row["labels"]), pa.array(codes), pa.array(error)], ["vec_id", "label", "code", "error"])

    return chunks.mapInArrow(encode, f"{', '.join(ids)}, code string, error long"), books


def _as_bytes(column: pa.Array) -> bytes:
    """A column of any type as Arrow's own bytes."""
    out = pa.BufferOutputStream()
    batch = pa.record_batch([column], ["x"])
    with pa.ipc.new_stream(out, batch.schema) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _from_bytes(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_all().column(0).combine_chunks()


def code_report(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """vec_id, code and error of each vector, label_error (the error summed over all vectors of equal
    label, null labels together) and codebooks_sha256, the digest of all codebook components in order."""
    coded, books = compress(vectors, parts, entries, rounds)
    coded = saved(coded)
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256).alias("codebooks_sha256")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", digest)
