"""Numpy kernels over Arrow text columns: words, hashes of words and windows, ragged slices.

Words are runs of bytes other than the ASCII blanks 0x20 and 0x09-0x0D. All functions work on
the concatenated UTF-8 bytes of many documents at once and need memory in proportion to them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK = 1 << 19
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def text_bytes(column: pa.ChunkedArray | pa.Array, end: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, each followed by `end`, and the offset of every row (one
    more at the end). A null row counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if end:
        column = pc.binary_join_element_wise(column, pa.scalar(end, pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the row it is in. Every row must end with a blank."""
    blank = np.ones(len(data) + 1, dtype=bool)
    np.take(BLANK, data, out=blank[1:])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and its inverse modulo 2 ** 64, for i below size."""
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        out.append(np.cumprod(table, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _table_size(n: int) -> int:
    return max(BLOCK, 1 << int(n).bit_length())


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each range; starts must ascend.

    Works through blocks of ranges, so that temporary arrays stay small beside the input.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, origin + BLOCK // 2)))
        stop = int(ends[first:last].max())
        power, inverse = _powers(base, _table_size(stop - origin + 1))
        sums = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum((values[origin:stop].astype(np.uint64) + np.uint64(1)) * power[: stop - origin], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[b] - sums[a]) * inverse[a]
        first = last
    return mix(out)


def hash_windows(values: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """A hash of every run of `width` consecutive values, by its first position."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(values) - width + 1)
    return hash_ranges(values, starts, starts + width, base)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all ranges, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of `size` positions lie in a window of `width` that begins at one of starts."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + width, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position of every run of equal neighbours (over all columns together)."""
    n = len(columns[0])
    if not n:
        return np.zeros(0, np.int64)
    new = np.zeros(n, dtype=bool)
    new[0] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def pack_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given words, each followed by one space, and the offset of each (one more at the end)."""
    mark = np.zeros(len(data) + 1, np.int8)
    mark[starts] = 1
    mark[ends] -= 1
    keep = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    keep[ends] = True
    packed = data[keep]
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts + 1, out=offsets[1:])
    packed[offsets[1:] - 1] = 0x20
    return packed, offsets
