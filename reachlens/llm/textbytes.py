"""Numpy helpers over the UTF-8 bytes of a whole Arrow column of texts.

Texts stay end to end in one byte array; per-text boundaries travel as offsets.  Hashes are
64-bit and the same in every process, so tasks on different machines agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once, so that intermediate arrays stay in the processor's cache.
BLOCK = 1 << 19

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: White space that separates words: blank, tab, newline, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and where each row starts, with one more
    entry for the end.  Nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def row_blocks(starts: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about `size` bytes each, one row at least."""
    row, last = 0, len(starts) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        yield row, end
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (splitmix64's finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte, and the same with A-Z read as a-z.
BYTE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_BYTE = BYTE.copy()
LOWER_BYTE[65:91] = BYTE[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """BASE**i modulo 2**64 for i from 0 to n at least."""
    return _powers(int(BASE_INVERSE if inverse else BASE), 1 << max(n, BLOCK).bit_length())


def prefix_hashes(data: np.ndarray, table: np.ndarray = BYTE) -> np.ndarray:
    """Running sums from which `span_hashes` reads the hash of any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(len(data))[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal bytes have equal hashes wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), True)[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of each word (letters A-Z as a-z), and how many words stand before each row.
    Words are runs of bytes other than white space and never cross rows."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(starts), np.int64)
    solid = ~SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edge = starts[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = solid[edge]
    ends[edge - 1] = solid[edge - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return span_hashes(prefix_hashes(data, LOWER_BYTE), first, last), first, np.searchsorted(first, starts)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of n words; of all words as one run if there are fewer."""
    if not len(words):
        return words
    width = min(n, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * BASE + words[k : k + count]
    return mix(out)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, row by row."""
    data, starts = utf8(column)
    for i, j in row_blocks(starts):
        words, _, before = word_hashes(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
        for a, b in zip(before[:-1], before[1:], strict=True):
            yield np.unique(shingles(words[a:b], n))


def cut_long_rows(data: np.ndarray, starts: np.ndarray, size: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Starts of pieces of at most about `size` bytes, cut at white space, and the row of each piece."""
    if not len(starts) > 1 or np.diff(starts).max() <= size:
        return starts, np.arange(len(starts) - 1)
    cuts, owner = [], []
    for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
        while True:
            cuts.append(a)
            owner.append(row)
            if b - a <= size:
                break
            blank = np.flatnonzero(SPACE[data[a + size // 2 : a + size]])
            a += size // 2 + int(blank[-1]) if len(blank) else size
    return np.array([*cuts, starts[-1]]), np.array(owner)
