"""Remove long passages that an earlier document already has, with distributed suffix sorting.

Every string of ``LENGTH`` bytes is assigned to an anchor, the smallest hash of the
short strings inside it, so equal strings have equal anchors wherever they stand.

1. Documents exchange compressed anchor hashes and learn which ones others share.
2. Only the text around shared anchors moves: pieces meet, by anchor, in one task.
3. There a suffix array brings equal strings together, and common prefixes of
   neighbours tell which strings also start in a document with a smaller id.

Equal pieces are sent once per task, so a passage that stands in every document
does not gather in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.exchange import is_member, owner_starts
from scorebook.llm.jaccard_join import HASH_BITS, shared_members
from scorebook.llm.staging import shuffle_width
from scorebook.llm.suffixes import repeats_previous, suffix_order, words_at
from scorebook.llm.texts import mix, powers, prefix_hashes, range_hashes, row_slices, text_bytes

LENGTH = 50
ANCHOR_BYTES = 20
_ROW_BITS = np.uint64(64 - HASH_BITS)
#: Text that a task holds back to send equal pieces once.
_PIECES_BYTES = 8 << 20
#: Input for each group of anchors; the text around shared anchors is at most a few times as long.
_GROUP_BYTES = 8 << 20
#: Text sorted at once; only pieces with one anchor can make it more.
_SORTED_BYTES = 1 << 20
_PIECE = np.dtype([("key", "<i8"), ("rank", "<i8"), ("anchor", "<u4"), ("at", "<i4"), ("size", "<i4")])
_SENT = "owner int, pieces binary, text binary, key long, spans array<int>"
_SCHEMA = pa.schema(
    [("owner", pa.int32()), ("pieces", pa.binary()), ("text", pa.binary()), ("key", pa.int64()), ("spans", pa.list_(pa.int32()))]
)
RESULTS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<int>"


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find each byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept_sha256`` (of the other bytes, in order)
    and ``removed`` (start and end of each run, alternating).  Strings are judged on the
    input, overlaps count, and matches never cross documents.  Null counts as empty; texts
    under 50 bytes lose nothing.  Rows that share an id do not affect one another, and a
    null id is larger than any.  An empty table gives an empty result.
    """
    owners = shuffle_width(docs)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    keyed = rows.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    anchors = shared_members(keyed.select(F.col("row_key").alias("doc_id"), "text"), anchor_sets, owners, 0)
    anchors = anchors.where("shared is not null").select(F.col("doc_id").alias("anchor_key"), "shared")
    near = keyed.join(anchors.dropDuplicates(["anchor_key"]), F.col("row_key") == F.col("anchor_key"), "left")
    sent = near.select("row_key", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("rank"), "text", "shared")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(owners, -(-size // _GROUP_BYTES))
    found = sent.mapInArrow(_send(groups), _SENT).groupBy("owner").applyInArrow(_judge, "key long, spans array<int>")
    spans = found.groupBy("key").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    return keyed.join(spans, F.col("row_key") == F.col("key"), "left").select("doc_id", "text", "spans").mapInArrow(_cut, RESULTS)


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every string of LENGTH bytes inside a row, and its anchor hash."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = prefix_hashes(data, fold_case=False)
    low = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * powers(len(sums))[1][: len(sums) - ANCHOR_BYTES])
    width, want = 1, LENGTH - ANCHOR_BYTES + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    inside = np.ones(len(low), bool)
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
    starts = np.flatnonzero(inside)
    return starts, low[starts]


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first and last start, anchor, row."""
    starts, anchors = _anchors(data, offsets)
    row = np.searchsorted(offsets, starts, "right") - 1
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]))[: len(starts)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return starts[first], starts[last], anchors[first], row[first]


def anchor_sets(texts: pa.Array) -> tuple[np.ndarray, None]:
    """(anchor hash, row) packed in one integer each, distinct and sorted; every row counts for itself."""
    data, offsets = text_bytes(texts)
    _, _, anchors, row = _runs(data, offsets)
    return np.unique(anchors >> _ROW_BITS << _ROW_BITS | row.astype(np.uint64)), None


def _send(owners: int):
    """Cut out the text around shared anchors, for the owner of the anchor."""
    edges = np.array(owner_starts(owners, HASH_BITS), np.uint64)

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        text = np.concatenate([one[0] for one in held])
        piece = np.concatenate([one[1] for one in held])
        hashes = np.concatenate([one[3] for one in held])
        owner = np.concatenate([one[2] for one in held])
        begins = np.cumsum(piece["size"].astype(np.int64)) - piece["size"]
        lowest, _ = _lowest_rank(piece, hashes)
        again = piece["rank"] > lowest
        yield from _spans(piece[again], piece["at"][again], piece["at"][again] + piece["size"][again])
        order = np.flatnonzero(~again)
        order = order[np.argsort(owner[order], kind="stable")]
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([owner[part[0]]], pa.int32()),
                    pa.array([piece[part].tobytes()], pa.binary()),
                    pa.array([_gather(text, begins[part], piece["size"][part]).tobytes()], pa.binary()),
                    pa.nulls(1, pa.int64()),
                    pa.nulls(1, pa.list_(pa.int32())),
                ],
                schema=_SCHEMA,
            )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for low, high in row_slices(text_bytes(batch["text"])[1]):
                rows = batch.slice(low, high - low)
                data, offsets = text_bytes(rows["text"])
                shared = rows["shared"]
                counts = shared.value_lengths().fill_null(0).to_numpy()
                known = np.sort(
                    shared.flatten().to_numpy().astype(np.uint64) << _ROW_BITS
                    | np.repeat(np.arange(len(rows), dtype=np.uint64), counts)
                )
                first, last, anchor, row = _runs(data, offsets)
                keep = is_member(anchor >> _ROW_BITS << _ROW_BITS | row.astype(np.uint64), known)
                first, last, anchor, row = first[keep], last[keep], anchor[keep], row[keep]
                piece = np.zeros(len(first), _PIECE)
                piece["key"], piece["rank"] = rows["row_key"].to_numpy()[row], rows["rank"].to_numpy()[row]
                piece["anchor"] = anchor >> np.uint64(20) & np.uint64(0xFFFFFFFF)
                piece["at"], piece["size"] = first - offsets[row], last - first + LENGTH
                owner = np.searchsorted(edges, anchor >> _ROW_BITS, "right") - 1
                hashes = range_hashes(prefix_hashes(data, fold_case=False), first, last + LENGTH)
                held.append((_gather(data, first, piece["size"]), piece, owner, hashes))
                size += len(held[-1][0])
                if size > _PIECES_BYTES:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    return send


def _gather(text: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sizes = sizes.astype(np.int64)
    return text[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _lowest_rank(piece: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the smallest rank among equal pieces, and the number of its text."""
    if not len(piece):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, which = np.unique(hashes, return_inverse=True)
    order = np.lexsort((piece["rank"], which))
    first = order[np.flatnonzero(np.diff(which[order], prepend=-1))]
    return piece["rank"][first][which], which


def _spans(piece: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans to remove, put together for each row; they go to any owner, who passes them on."""
    if len(piece):
        order = np.lexsort((starts, piece["key"]))
        key, starts, ends = piece["key"][order], starts[order], ends[order]
        # Neighbouring spans of a row that touch become one.
        group = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (starts[1:] > ends[:-1])))
        key, starts, ends = key[group], starts[group], np.maximum.reduceat(ends, group)
        rows = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        pairs = np.stack([starts, ends], axis=1).astype(np.int32).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.append(rows * 2, len(pairs)).astype(np.int32)), pa.array(pairs))
        owner = (key[rows] % 1009).astype(np.int32) - 1009
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner), pa.nulls(len(rows), pa.binary()), pa.nulls(len(rows), pa.binary()), pa.array(key[rows]), lists],
            schema=_SCHEMA,
        )


def _judge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Which strings of the pieces also start in a document of smaller rank."""
    if key[0].as_py() < 0:
        return table.select(["key", "spans"])
    piece = np.concatenate([np.frombuffer(one.as_py(), _PIECE) for one in table["pieces"]])
    text = np.concatenate([np.frombuffer(one.as_py(), np.uint8) for one in table["text"]])
    begins = np.cumsum(piece["size"].astype(np.int64)) - piece["size"]
    order = np.argsort(piece["anchor"])
    size = np.cumsum(piece["size"][order].astype(np.int64))
    new = np.flatnonzero(np.diff(piece["anchor"][order])) + 1
    full = np.flatnonzero(np.diff(size[new - 1] // _SORTED_BYTES, prepend=0))  # cut between anchors
    parts = []
    for some in np.split(order, new[full]):
        parts += [part.select(["key", "spans"]) for part in _judge_some(text, begins[some], piece[some])]
    return pa.Table.from_batches(parts, pa.schema([_SCHEMA.field("key"), _SCHEMA.field("spans")]))


def _judge_some(text: np.ndarray, begins: np.ndarray, piece: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans to remove from the rows of some pieces, among them all that share an anchor with one."""
    text = _gather(text, begins, piece["size"])
    begins = np.cumsum(piece["size"].astype(np.int64)) - piece["size"]
    lowest, which = _lowest_rank(piece, range_hashes(prefix_hashes(text, False), begins, begins + piece["size"]))
    again = piece["rank"] > lowest
    # One copy of each text goes into the suffix array, with the smallest rank that has it.
    _, one = np.unique(which, return_index=True)
    sizes = piece["size"][one].astype(np.int64)
    ends = np.cumsum(sizes)
    hit = repeated_starts(_gather(text, begins[one], sizes), ends, lowest[one])
    edges = np.diff(hit.astype(np.int8), prepend=0, append=0)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    holder = np.searchsorted(ends, starts, "right")  # a run of starts never reaches the next text
    offset = starts - (ends - sizes)[holder]
    length = stops - starts + LENGTH - 1
    # All pieces of the smallest rank share what was found for their text.
    mine = np.flatnonzero(~again)
    mine = mine[np.argsort(which[mine], kind="stable")]
    low, high = np.searchsorted(which[mine], holder), np.searchsorted(which[mine], holder, "right")
    run = np.repeat(np.arange(len(starts)), high - low)
    own = mine[_gather(np.arange(len(mine)), low, high - low)]
    at = np.concatenate([piece["at"][again], piece["at"][own] + offset[run]])
    size = np.concatenate([piece["size"][again], length[run]])
    yield from _spans(np.concatenate([piece[again], piece[own]]), at, at + size)


def repeated_starts(text: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where strings of LENGTH bytes start that also start in a text of smaller rank.

    ``text`` holds several texts, each up to its entry in ``ends``; no string crosses them.
    """
    holder = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    whole = np.arange(len(text)) + LENGTH <= ends[holder]
    order = suffix_order(text, LENGTH)
    order = order[whole[order]]
    group = np.flatnonzero(~repeats_previous(order, words_at(text, LENGTH), LENGTH))
    found = np.zeros(len(text), bool)
    if len(order):
        rank = ranks[holder[order]]
        lowest = np.repeat(np.minimum.reduceat(rank, group), np.diff(np.append(group, len(order))))
        found[order] = rank > lowest
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's spans and hash what is left of its text."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data, removed = (text.as_py() or "").encode(), []
            if spans.is_valid:
                pairs = spans.values.to_numpy().reshape(-1, 2)
                for start, end in pairs[np.argsort(pairs[:, 0])].tolist():
                    if removed and start <= removed[-1]:
                        removed[-1] = max(removed[-1], end)
                    else:
                        removed += [start, end]
            edges = [0, *removed, len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(removed) // 2, hashlib.sha256(kept).hexdigest(), removed))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * 5, kinds))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"],
        )
