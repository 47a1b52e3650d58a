"""Vectorised work on the bytes of many texts at once, for use inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on together; one longer text is taken whole.
SLICE_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: A random number for each byte value, so that hashes don't follow the order of the alphabet.
BYTE_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)


def utf8_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``(first row, bytes, offsets)`` for runs of rows; row i spans ``offsets[i]:offsets[i + 1]``.  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(6)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(n, 2).bit_length())[:n]


def words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and of each text the index of its first word (one more entry at the end).

    ``apart`` says for each byte value whether it stands between words.
    """
    visible = ~apart[data]
    first, last = visible.copy(), visible.copy()
    first[1:] &= ~visible[:-1]
    last[:-1] &= ~visible[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = visible[begins]
    last[begins[1:] - 1] = visible[begins[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[LOWER[data]] * powers(BASE, n), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(BASE_INVERSE, n + 1)[starts])


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words; a shorter text is one run, an empty one none."""
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    joined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        joined += hashes[k : k + len(joined)] * weights[k]
    joined = mixed(joined)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= size:
            yield np.unique(joined[start : end - size + 1])
        elif end > start:
            short = hashes[start:end] * weights[: end - start]
            yield mixed(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - start))
        else:
            yield np.empty(0, np.uint64)


def text_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each row's text."""
    for _, data, offsets in utf8_slices(column):
        starts, ends, bounds = words(data, offsets)
        yield from shingle_hashes(word_hashes(data, starts, ends), bounds, size)
