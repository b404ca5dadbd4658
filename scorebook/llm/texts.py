"""Vectorised views of text columns: byte buffers, word spans and rolling hashes.

The kernels work on the UTF-8 bytes of many documents at once, so the cost per
document is small and the memory per call is bounded by the slice of rows passed
in (``row_slices``).  A null text reads as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Words of so many bytes are hashed one by one.
LONG_SPAN = 256
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the offset at which each row starts (one more at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` bytes; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = last


def byte_set(separators: bytes) -> np.ndarray:
    """Table that is true for every byte that belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if size > 8 * SLICE_BYTES:  # a single very long text: do not keep its tables
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all the bits of the input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hashes(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Running sums from which the hash of any byte range follows (see ``range_hashes``)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * powers(len(data))[0], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    value = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mix(value + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """Hashes of short byte ranges, such as words, that tell long ones apart, too.

    The sums behind ``range_hashes`` are polynomials modulo 2^64, for which different
    texts of 512 bytes or more with the same value can be constructed.
    """
    hashes = range_hashes(prefix_hashes(data, fold_case), starts, ends)
    for k in np.flatnonzero(ends - starts >= LONG_SPAN):
        text = data[starts[k] : ends[k]].tobytes()
        digest = blake2b(text.lower() if fold_case else text, digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and each row's first word (one more at the end)."""
    starts, ends, first = word_spans(data, offsets, is_word)
    return span_hashes(data, starts, ends, fold_case), first


def gram_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside a row, and each row's first run (one more at the end)."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    runs = len(words) - size + 1
    value = np.zeros(runs, np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + words[k : k + runs]
    counts = np.diff(first)
    keep = np.ones(runs, bool)
    for k in range(1, size):  # runs that would reach into the next row
        at = first[1:][counts >= k] - k
        keep[at[at < runs]] = False
    grams = np.maximum(counts - size + 1, 0)
    return mix(value[keep] + np.uint64(size)), np.concatenate([[0], np.cumsum(grams)])
