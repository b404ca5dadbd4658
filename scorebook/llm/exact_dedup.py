"""Exact deduplication: exchange compressed fingerprints first, move texts only where they match.

1. Every task hashes its texts and sends each owner of a hash range one sorted,
   Golomb-coded slice of fingerprints.
2. Owners answer with bitmaps of the fingerprints that other tasks hold too.
3. Only the texts so marked are shuffled and compared byte by byte.  The
   comparison is an aggregation that combines before the shuffle, so a text that a
   third of all rows share still reaches its group as one row per task.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.exchange import shared_hashes, slices
from scorebook.llm.staging import shuffle_width, staged

FINGERPRINT_BITS = 64
ROWS_PER_SENDER = 1_000_000
_SENT = "sender long, owner int, code binary, ids array<long>, digests binary, places array<int>"


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z; the largest id of a group stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the lower-cased text.  A null text counts as empty.  Rows
    that repeat with the same id are all members of their group and all count as
    kept when their id stays.  A null id never stays while the group has another.
    An empty table gives an empty result.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    owners = shuffle_width(docs)
    sent = staged(rows.mapInArrow(_sender(owners), _SENT))
    answers = shared_hashes(sent, owners, FINGERPRINT_BITS)
    marked = staged(
        sent.select("sender", "owner", "ids", "digests", "places")
        .join(answers, ["sender", "owner"])
        .select("ids", "digests", "places", "bitmap")
        .mapInArrow(_mark, "doc_id long, text_sha256 string, suspect boolean")
    )
    suspects = marked.where("suspect").select(F.col("doc_id").alias("suspect_id")).distinct()
    folded = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    groups = (
        rows.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
        .groupBy(folded.alias("text"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    single = marked.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    shared = (
        marked.where("suspect").join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    )
    return single.unionByName(shared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _sender(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, sender = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            digests = b"".join(
                hashlib.sha256((text or "").encode().lower()).digest() for text in _each(batch["text"])
            )
            held.append((batch["doc_id"], np.frombuffer(digests, np.uint8).reshape(-1, 32)))
            rows += len(batch)
            if rows >= ROWS_PER_SENDER:
                yield from _slices(held, sender, owners)
                held, rows, sender = [], 0, sender + 1
        if rows:
            yield from _slices(held, sender, owners)

    return send


def _each(column: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in column)


def _slices(held: list, sender: int, owners: int) -> Iterator[pa.RecordBatch]:
    ids = pa.concat_arrays([part[0] for part in held])
    digests = np.concatenate([part[1] for part in held])
    prints = np.ascontiguousarray(digests[:, :8]).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(prints, kind="stable")
    ids, digests = ids.take(pa.array(order)), digests[order]
    distinct, first, place = np.unique(prints[order], return_index=True, return_inverse=True)
    first = np.append(first, len(order))
    for owner, low, high, code in slices(distinct, owners, FINGERPRINT_BITS):
        a, b = int(first[low]), int(first[high])
        yield pa.RecordBatch.from_pylist(
            [{"sender": sender, "owner": owner, "code": code, "digests": digests[a:b].tobytes()}],
            pa.schema([("sender", pa.int64()), ("owner", pa.int32()), ("code", pa.binary()), ("digests", pa.binary())]),
        ).add_column(3, "ids", _one_list(ids[a:b])).append_column(
            "places", _one_list(pa.array((place[a:b] - low).astype(np.int32)))
        )


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spread slices into rows; a row is suspect when its fingerprint occurs again anywhere."""
    for batch in batches:
        for k in range(len(batch)):
            ids, places = batch["ids"][k].values, batch["places"][k].values.to_numpy()
            elsewhere = np.unpackbits(np.frombuffer(batch["bitmap"][k].as_py(), np.uint8)).astype(bool)
            again = elsewhere[: places[-1] + 1] | (np.bincount(places) > 1)
            digests = batch["digests"][k].as_py().hex()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([digests[i : i + 64] for i in range(0, len(digests), 64)]), pa.array(again[places])],
                ["doc_id", "text_sha256", "suspect"],
            )
