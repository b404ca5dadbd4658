"""Golomb coding (power-of-two divisors) of sorted 64-bit integers, vectorised.

Sorted values are stored as gaps.  Each gap is a quotient in unary and a fixed
number of remainder bits; with evenly spread values that is within half a bit of
the entropy.  ``encode`` and ``decode`` are exact inverses for any sorted array,
repeats included.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<IBI")


def encode(values: np.ndarray, low: int = 0) -> bytes:
    """Code sorted values, all of them at least ``low``."""
    n = len(values)
    if not n:
        return _HEADER.pack(0, 0, 0)
    gaps = np.diff(values, prepend=np.uint64(low))
    width = max(0, (max(1, (int(values[-1]) - low) // n)).bit_length() - 1)
    stops = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1, np.uint8)
    unary[stops] = 1
    head = np.packbits(unary)
    bits = np.unpackbits(gaps.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little", count=width)
    return _HEADER.pack(n, width, len(head)) + head.tobytes() + np.packbits(bits).tobytes()


def decode(code: bytes, low: int = 0) -> np.ndarray:
    """The values that ``encode`` was given with the same ``low``."""
    n, width, length = _HEADER.unpack_from(code)
    if not n:
        return np.zeros(0, np.uint64)
    body = np.frombuffer(code, np.uint8, offset=_HEADER.size)
    stops = np.flatnonzero(np.unpackbits(body[:length]))[:n]
    gaps = np.diff(stops, prepend=-1).astype(np.uint64) - np.uint64(1)
    gaps <<= np.uint64(width)
    if width:
        bits = np.zeros((n, 64), np.uint8)
        bits[:, :width] = np.unpackbits(body[length:], count=n * width).reshape(n, width)
        gaps |= np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(low)
