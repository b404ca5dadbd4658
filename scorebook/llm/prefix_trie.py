"""Trie of conversations: every distinct beginning once, with what it saves to store it once.

Most beginnings of a conversation occur nowhere else.  A count-min sketch of the digests
of all beginnings proves that for nearly all of them: a beginning whose estimate is one
is the only one of its kind, and so are all that continue it.  Those are written where
they are.  Only beginnings that may be shared, and the first one that is not, are
shuffled and grouped exactly; a wrong estimate costs a few more shuffled rows, never a result.

Each node is named by its smallest member.  The nodes that a conversation names lie one
below the other, so it sums them up itself and sends the sums to the nodes above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm import golomb
from scorebook.llm.exchange import owner_starts, slices
from scorebook.llm.staging import staged
from scorebook.llm.texts import byte_set, text_bytes, word_spans

DIGEST_BYTES = 16
#: Counters per beginning and row of the sketch, which has two rows.
CELLS_PER_PREFIX = 8
#: The sketch is sent to every task as one bit per counter: 64 MB at most.  Beyond it, more beginnings are shuffled.
MOST_CELL_BITS = 28
_OWNERS = 64
_DIGESTS_PER_SENDER = 2_000_000
_IS_WORD = byte_set(b" \t\n\v\f\r")
_PATHS = "conv_id long, length int, path array<binary>, words array<int>"
#: A node read as the child of another needs its parent's name; so many parents at most are looked up in every task.
_HOT_PARENTS = 10_000
_NO_ENDS = sha256(b"").hexdigest()


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row per node, a distinct sequence of first turns, from the root, which has none.

    ``turns_column`` is an array of structs with ``role`` and ``text``, in order; null in
    their place counts as empty, a null array as no turns.  A conversation is a member of all nodes
    that it begins with.  Returns ``conv_id`` (the smallest member's), ``depth`` (turns),
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children at or below it), ``saved_tokens`` (words that
    need not be stored again, at or below it) and ``ends_sha256`` (digest of the ids of the
    members that end here, ascending, joined by commas).

    Conversations that share an id are members of their own; one without id counts as
    having the smallest one there is.  An empty table gives an empty result.
    """
    lowest = F.lit(-(1 << 63)).cast("long")
    turns = F.col(f"`{turns_column}`")
    rows = conversations.select(
        F.coalesce(F.col(f"`{id_column}`").cast("long"), lowest).alias("conv_id"),
        F.transform(turns, lambda turn: F.coalesce(turn["role"], F.lit(""))).alias("roles"),
        F.transform(turns, lambda turn: F.coalesce(turn["text"], F.lit(""))).alias("texts"),
    )
    paths = staged(rows.mapInArrow(_digests, _PATHS).withColumn("row", F.monotonically_increasing_id()))
    heads = staged(_possibly_shared(paths))
    nodes = staged(_nodes(heads))
    depth = F.explode(F.sequence(F.size("path"), F.col("length")))
    tails = heads.where(F.col("length") >= F.size("path")).select("conv_id", "length", depth.alias("depth"))
    last = F.col("depth") == F.col("length")
    return _trie_nodes(heads, nodes).unionByName(
        tails.select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            F.col("conv_id").alias("parent_conv_id"),
            F.lit(1).cast("long").alias("n_convs"),
            F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"),
            F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_NO_ENDS).alias("ends_sha256"),
        )
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the digest of every beginning, the empty one first, and the words of each one's last turn."""
    for batch in batches:
        texts = batch["texts"]
        _, _, first = word_spans(*text_bytes(texts.flatten()), _IS_WORD)
        counts, at = np.diff(first).tolist(), 0
        paths, words = [], []
        for roles, said in zip(batch["roles"].to_pylist(), texts.to_pylist()):
            path = [b""]
            for role, text in zip(roles or [], said or []):
                role = role.encode()
                path.append(blake2b(b"%b%d:%b%b" % (path[-1], len(role), role, text.encode()), digest_size=DIGEST_BYTES).digest())
            paths.append(path)
            words.append([0, *counts[at : at + len(path) - 1]])
            at += len(path) - 1
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv_id"],
                pa.array([len(path) - 1 for path in paths], pa.int32()),
                pa.array(paths, pa.list_(pa.binary())),
                pa.array(words, pa.list_(pa.int32())),
            ],
            ["conv_id", "length", "path", "words"],
        )


def _possibly_shared(paths: DataFrame) -> DataFrame:
    """Cut each path after the first beginning that the sketch proves to be unique."""
    prefixes = paths.agg(F.sum("length")).first()[0] or 0
    bits = min(max(int(CELLS_PER_PREFIX * prefixes).bit_length(), 10), MOST_CELL_BITS)
    shared = paths.sparkSession.sparkContext.broadcast(_shared_cells(paths, bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            cells, ends = _cells(batch["path"], bits)
            unique = np.flatnonzero(~np.all(table[cells >> 3] >> (cells & 7).astype(np.uint8) & 1, axis=0))
            # Beginnings with a turn, per conversation, and the first unique one among them.
            starts, found = ends[:-1], np.append(unique, len(cells[0]))
            head = np.minimum(found[np.searchsorted(found, starts)] + 1, ends[1:]) - starts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(head.astype(np.int32))], [*batch.schema.names, "head"])

    marked = paths.mapInArrow(cut, f"{_PATHS}, row long, head int")
    kept = F.col("head") + 1
    return marked.select(
        "conv_id", "row", "length", F.slice("path", F.lit(1), kept).alias("path"), F.slice("words", F.lit(1), kept).alias("words")
    )


def _cells(paths: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Both counters of every beginning but the empty ones, and where each conversation's begin (one more at the end)."""
    lengths = pc.list_value_length(paths).to_numpy()
    digests, _ = text_bytes(paths.flatten())  # empty beginnings add no bytes
    halves = digests.copy().view("<u8").reshape(-1, 2).T
    cells = (halves >> np.uint64(64 - bits)).astype(np.int64)
    cells[1] += 1 << bits
    return cells, np.concatenate([[0], np.cumsum(lengths - 1)])


def _shared_cells(paths: DataFrame, bits: int) -> np.ndarray:
    """One bit for each counter of the sketch: whether it counted several beginnings."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(_cells(batch["path"], bits)[0].ravel())
            if sum(map(len, held)) >= _DIGESTS_PER_SENDER:
                yield from send(np.concatenate(held))
                held = []
        if held:
            yield from send(np.concatenate(held))

    def send(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
        cells, counts = np.unique(cells.astype(np.uint64), return_counts=True)
        for owner, low, high, code in slices(cells, _OWNERS, bits + 1):
            several = np.packbits(counts[low:high] > 1).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([owner], pa.int32()), pa.array([code]), pa.array([several])], ["owner", "code", "several"])

    def add_up(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low = owner_starts(_OWNERS, bits + 1)[key[0].as_py()]
        once = np.zeros((2 << bits) // _OWNERS, bool)
        again = once.copy()
        for code, several in zip(table["code"], table["several"]):
            cells = (golomb.decode(code.as_py(), low) - np.uint64(low)).astype(np.int64)
            again[cells] |= once[cells] | np.unpackbits(np.frombuffer(several.as_py(), np.uint8), count=len(cells)).astype(bool)
            once[cells] = True
        return pa.table({"owner": pa.array([key[0].as_py()], pa.int32()), "cells": [np.packbits(again, bitorder="little").tobytes()]})

    sent = paths.select("path").mapInArrow(count, "owner int, code binary, several binary")
    found = dict(sent.groupBy("owner").applyInArrow(add_up, "owner int, cells binary").collect())
    nothing = bytes((2 << bits) // _OWNERS // 8)
    return np.frombuffer(b"".join(bytes(found.get(owner, nothing)) for owner in range(_OWNERS)), np.uint8)


def _nodes(heads: DataFrame) -> DataFrame:
    """The nodes on all cut paths, each with the sums over the nodes below it that have the same smallest member."""
    turns = F.posexplode(F.arrays_zip("path", "words")).alias("depth", "turn")
    members = heads.select("conv_id", "row", "length", F.size("path").alias("size"), turns)
    ends, continues = F.col("length") == F.col("depth"), F.col("length") > F.col("depth")
    counted = members.groupBy(F.col("turn.path").alias("digest")).agg(
        F.max("depth").alias("depth"),
        F.max("turn.words").alias("words"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if(ends).alias("n_ends"),
        F.count_if(continues & (F.col("depth") == F.col("size") - 1)).alias("tails"),
        F.min(F.struct("conv_id", "row")).alias("first"),
    )
    named = counted.select("*", "first.*").drop("first")
    own = Window.partitionBy("row").orderBy(F.col("depth").desc())
    no_child = (F.col("n_ends") == F.col("n_convs")) | (F.col("tails") > 0)
    return named.select(
        "digest",
        "depth",
        "conv_id",
        "row",
        "n_convs",
        (F.col("tails") + F.when(F.lag("depth").over(own).isNotNull(), 1).otherwise(0)).alias("n_children"),
        F.first(no_child).over(own).cast("long").alias("n_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("words")).over(own).alias("saved_tokens"),
        F.lead("depth").over(own).isNull().alias("top"),
    )


def _trie_nodes(heads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add to the nodes what lies below them under other names, their parents and who ends there."""
    tops = nodes.where("top and depth > 0").select("row", "digest", "depth", "n_leaves", "saved_tokens")
    above = tops.join(heads.select(F.col("row").alias("of"), "path"), F.col("row") == F.col("of"))
    sums = above.select("depth", "n_leaves", "saved_tokens", F.posexplode(F.slice("path", F.lit(1), F.col("depth"))).alias("at", "digest"))
    is_parent = F.col("at") == F.col("depth") - 1
    parents = above.select("digest", F.element_at("path", F.col("depth")).alias("parent"))
    ended = heads.where(F.col("length") == F.size("path") - 1).select(F.element_at("path", -1).alias("digest"), "conv_id")
    parts = [
        nodes.select("*", F.when(~F.col("top"), F.col("conv_id")).alias("parent_conv_id")).drop("row", "top"),
        sums.select("digest", "n_leaves", "saved_tokens", F.when(is_parent, 1).otherwise(0).cast("long").alias("n_children")),
        _names(parents, nodes),
        _end_digests(ended),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    return every.groupBy("digest").agg(
        F.max("conv_id").alias("conv_id"),
        F.max("depth").cast("long").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max("ends_sha256"), F.lit(_NO_ENDS)).alias("ends_sha256"),
    ).drop("digest")


def _names(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """``digest`` of each child and its parent's name.  Parents of very many children are looked up without a shuffle."""
    members = nodes.agg(F.sum("n_convs")).first()[0] or 0
    # The members of all nodes add up to this number, so no more than _HOT_PARENTS nodes pass the test.
    hot: Column = F.col("n_convs") * _HOT_PARENTS > members
    names = nodes.select(F.col("digest").alias("of"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    same = F.col("parent") == F.col("of")
    tried = children.join(F.broadcast(names.where(hot).drop("n_convs")), same, "left")
    found, rest = tried.where("of is not null"), tried.where("of is null").select("digest", "parent")
    return found.select("digest", "parent_conv_id").unionByName(
        rest.join(names.where(~hot), same).select("digest", "parent_conv_id")
    )


def _end_digests(ended: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node, read in order: a node's ids pass through one task, none are kept there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            nodes, ids = batch["digest"].to_pylist(), batch["conv_id"].to_pylist()
            done = []
            for here, conversation in zip(nodes, ids):
                if digest is not None and here == node:
                    digest.update(b",%d" % conversation)
                    continue
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = here, sha256(b"%d" % conversation)
            yield _result(done)
        if digest is not None:
            yield _result([(node, digest.hexdigest())])

    ordered = ended.repartition("digest").sortWithinPartitions("digest", "conv_id")
    return ordered.mapInArrow(run, "digest binary, ends_sha256 string")


def _result(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.binary()), pa.array([row[1] for row in rows], pa.string())], ["digest", "ends_sha256"])
