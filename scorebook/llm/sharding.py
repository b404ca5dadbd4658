"""Cut a table into shards of equal bytes by histogram sort.

The bytes and rows below candidate keys are counted over all rows, a few key bits
at a time: each round looks only inside the bins that hold a cut, until the cuts
are close enough or single keys.  Then every row's shard, and its place in it, are
known, and one exchange brings the rows there.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import shuffle_width, staged

KEY_BITS = 64
#: Key bits counted in one round; fewer when many cuts are open, so that a round returns at most MOST_CELLS counts.
ROUND_BITS = 12
MOST_CELLS = 1 << 19
_LOWEST = -(1 << 63)


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return ``doc`` (the row), its ``shard``, its ``slot`` there and its ``size``; shards have nearly the same bytes.

    Rows are sorted by ``key``, a 64-bit integer, by default a hash of ``doc_id`` and
    ``text``, which also mixes sources evenly over the shards.  Shards are
    consecutive ranges of that order and ``slot`` counts from 0 in each.  ``size`` is
    by default the UTF-8 bytes of ``text`` plus 16 (a null text has none).  A cut is
    at most ``tolerance`` of a shard's bytes, or one key, from its ideal place; rows
    with the same key stay together.  With fewer rows than shards some shards are
    empty; an empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16 if size is None else size
    key = F.xxhash64("doc_id", "text") if key is None else key
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"),
        key.cast("long").alias("key"),
        size.cast("long").alias("size"),
    )
    per_shard = -(-shuffle_width(docs) // shards)  # a shard is sorted in several parts
    cuts = find_cuts(staged(rows.select("key", "size")), shards * per_shard, tolerance / per_shard)
    before = [0, *(rows_before for _, rows_before in cuts)]
    first_slots = [count - before[part - part % per_shard] for part, count in enumerate(before)]
    starts = F.array(*[F.lit(start).cast("long") for start, _ in cuts]).cast("array<long>")
    place = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return rows.withColumn("part", F.size(F.filter(starts, lambda start: start <= F.col("key")))).select(
        "doc",
        F.floor(F.col("part") / per_shard).cast("int").alias("shard"),
        (F.get(F.array(*[F.lit(slot).cast("long") for slot in first_slots]), F.col("part")) + place - 1).alias("slot"),
        "size",
    )


def find_cuts(keys: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """First key of every part but the first, and the exact number of rows before it.

    ``keys`` has columns ``key`` and ``size``.  Each round counts the bytes in the
    bins of the cells that still hold an open cut, over all rows.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cells = {cut: (0, 0, 0) for cut in range(1, parts)}  # leading key bits, bytes before, rows before
    bits, is_open = {cut: 0 for cut in cells}, set(cells) if total else set()
    known = 0
    while is_open and known < KEY_BITS:
        inside = {cells[cut][0] for cut in is_open}
        step = max(1, min(ROUND_BITS, (MOST_CELLS // len(inside)).bit_length() - 1, KEY_BITS - known))
        counts = _count_bins(keys, inside, known, step)
        known += step
        for cut in sorted(is_open):
            cell, size_before, rows_before = cells[cut]
            bins, want = counts[cell], cut * total / parts
            sizes = list(accumulate((size for _, size, _ in bins), initial=size_before))
            at = next((k for k in range(len(bins)) if sizes[k + 1] > want), len(bins) - 1)
            cells[cut] = (cell << step | bins[at][0], sizes[at], rows_before + sum(rows for *_, rows in bins[:at]))
            bits[cut] = known
            if want - sizes[at] <= tolerance * total / parts:
                is_open.remove(cut)
    return [(((cell << KEY_BITS - bits[cut]) + _LOWEST), rows) for cut, (cell, _, rows) in cells.items()]


def _count_bins(keys: DataFrame, inside: set[int], known: int, step: int) -> dict[int, list[tuple[int, int, int]]]:
    """For each cell, given by its ``known`` leading bits: (next ``step`` bits, bytes, rows) in order."""
    bits = F.col("key").bitwiseXOR(F.lit(_LOWEST))  # so that unsigned bits sort like the signed key
    if known:
        cell = F.shiftrightunsigned(bits, KEY_BITS - known)
        keys = keys.where(cell.isin([value - (1 << 64) if value >> 63 else value for value in inside]))
    counted = keys.groupBy(F.shiftrightunsigned(bits, KEY_BITS - known - step).alias("bin"))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for row in counted.agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect():
        value = row.bin % (1 << 64)
        found.setdefault(value >> step, []).append((value % (1 << step), row.bytes, row.rows))
    return {cell: sorted(bins) for cell, bins in found.items()}
