"""Find hashes that several senders hold, without moving what was hashed.

Every sender splits its sorted hashes by value range, one range per owner, and
sends each owner one Golomb-coded slice.  An owner answers each slice with a
bitmap: bit ``i`` says whether the sender's ``i``-th hash also came from another
sender.  A slice costs a few bits a hash, and a hash that is frequent everywhere
reaches its owner once per sender, so no owner gets more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.llm import golomb

ANSWERS = "sender long, owner int, bitmap binary"


def owner_starts(owners: int, bits: int) -> list[int]:
    """The lowest hash of ``bits`` bits that each owner is responsible for."""
    return [-(-(k << bits) // owners) for k in range(owners)]


def slices(hashes: np.ndarray, owners: int, bits: int) -> Iterator[tuple[int, int, int, bytes]]:
    """(owner, first, last, code) for each owner that gets some of the sorted, distinct hashes."""
    starts = owner_starts(owners, bits)
    edges = [*np.searchsorted(hashes, np.array(starts, np.uint64)), len(hashes)]
    for k, low in enumerate(starts):
        if edges[k] < edges[k + 1]:
            yield k, int(edges[k]), int(edges[k + 1]), golomb.encode(hashes[edges[k] : edges[k + 1]], low)


def shared_hashes(sent: DataFrame, owners: int, bits: int) -> DataFrame:
    """Answer slices (sender, owner, code) with bitmaps (sender, owner, bitmap)."""

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low = owner_starts(owners, bits)[key[0].as_py()]
        held = [golomb.decode(code.as_py(), low) for code in table["code"]]
        every = np.sort(np.concatenate(held))
        repeated = every[1:][every[1:] == every[:-1]]
        bitmaps = [np.packbits(is_member(part, repeated)).tobytes() for part in held]
        return pa.table(
            {"sender": table["sender"], "owner": table["owner"], "bitmap": pa.array(bitmaps, pa.binary())}
        )

    return sent.select("sender", "owner", "code").groupBy("owner").applyInArrow(answer, ANSWERS)


def is_member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``of``."""
    if not len(of):
        return np.zeros(len(values), bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values
