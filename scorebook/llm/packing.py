"""Pack documents into sequences of equal length, each filled with documents that fit together.

A document longer than a sequence fills some on its own; what is left of it, and all shorter
documents, go to shards with an inverted index each.  There, BM25 ranks the documents not yet used
by what they have in common with the one that starts a sequence, and the best ones fill it.
The last may be cut: its rest starts the next sequence and looks for neighbours of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.byte_tokens import byte_encoder
from scorebook.llm.texts import row_slices, text_bytes
from scorebook.session import new_work_dir

SEQUENCE_LENGTH = 1024
#: Tokens that one index holds, on average.
SHARD_TOKENS = 1 << 18
#: Text encoded at once.
ENCODED_BYTES = 3 << 20
#: How soon repeated words stop to count (k1), and how much long documents are held back (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
_PIECES = "doc_id long, start long, ids binary, doc_tokens long, rarest int"
_PACKED = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the pieces of all sequences: ``doc_id``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers, ``start`` is its
    place in the document, which has ``doc_tokens`` ids with the ``end_id`` after its text,
    and ``offset`` its place in the sequence.  A null text is an empty one: it has the end id only.

    Sequences hold ``length`` ids, a power of two.  What remains of a shard in the end is divided into
    sequences of smaller powers of two, so none needs padding.  Rows that share an id or have none are
    packed like any other.  An empty table gives an empty result.  ``tokenizer_file`` defines a byte-level
    tokenizer that keeps blanks; it is read where the job starts.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(definition.value)
        for batch in batches:
            for first, last in row_slices(text_bytes(batch["text"])[1], ENCODED_BYTES):
                ids, offsets = encoder.encode(batch["text"][first:last])
                ids = np.insert(ids, offsets[1:], end_id)
                yield _pieces(batch["doc_id"][first:last], ids, offsets + np.arange(len(offsets)), length)

    path = new_work_dir(spark, "packing")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows.mapInArrow(encode, _PIECES).write.option("parquet.enable.dictionary", "false").parquet(path)
    pieces = spark.read.schema(_PIECES).parquet(path)
    is_full = F.octet_length("ids") == 4 * length
    full = pieces.where(is_full).select(
        "doc_id", "start", "ids", "doc_tokens", (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.unionByName(_packed(pieces.where(~is_full), length))


def _pieces(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, length: int) -> pa.RecordBatch:
    """Cut the documents' ids after every ``length``."""
    sizes = np.diff(offsets)
    counts = -(-sizes // length)
    doc = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
    edges = np.append(offsets[doc] + start, len(ids))
    columns = [doc_ids.take(pa.array(doc)), start, _binary(ids, edges), sizes[doc], np.maximum.reduceat(ids, edges[:-1]).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["doc_id", "start", "ids", "doc_tokens", "rarest"])


def _binary(ids: np.ndarray, edges: np.ndarray) -> pa.Array:
    data = pa.py_buffer(ids.astype("<u4", copy=False).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * 4).astype(np.int32).tobytes()), data])


def _packed(pieces: DataFrame, length: int) -> DataFrame:
    """Pack pieces shorter than a sequence, shard by shard."""
    known = pieces.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("ids") / 4), F.lit(0))).first()
    holders = dict(pieces.select("ids").mapInArrow(_count_holders, "id long, n long").groupBy("id").agg(F.sum("n")).collect())
    found = np.zeros(max(holders, default=0) + 1)  # no longer than the tokenizer's vocabulary
    found[list(holders)] = list(holders.values())
    # An id in half of all pieces or more says nothing about what they have in common.
    rarity = np.maximum(np.log((known[0] - found + 0.5) / (found + 0.5)), 0)
    index = pieces.sparkSession.sparkContext.broadcast((rarity, known[1] / max(known[0], 1)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        data, edges = text_bytes(table["ids"])
        ids, edges = data.copy().view("<u4"), edges // 4
        order = related_order(ids, edges, *index.value, length)
        piece, inside, size, sequence, offset = cut_sequences(np.diff(edges)[order], length)
        piece = order[piece]
        begin = edges[piece] + inside
        numbers = (np.int64(TaskContext.get().partitionId()) << 33) + sequence
        rows = table.drop_columns("ids").take(pa.array(piece))
        ids_of = [ids[a : a + n].tobytes() for a, n in zip(begin, size)]
        columns = [rows["doc_id"].combine_chunks(), rows["start"].to_numpy() + inside, pa.array(ids_of, pa.binary()),
                   rows["doc_tokens"].combine_chunks(), numbers * 2 + 1, offset]
        yield pa.RecordBatch.from_arrays(
            [column if isinstance(column, pa.Array) else pa.array(column) for column in columns],
            ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    # Later ids of a byte-pair vocabulary are rarer: texts that share their rarest one come to the same shard.
    # Copies of one text share it, too; the second key divides them among several shards.
    shards = max(1, -(-int(known[1]) // SHARD_TOKENS))
    spread = F.xxhash64("doc_id", "start")
    placed = pieces.repartitionByRange(shards, "rarest", spread).sortWithinPartitions("rarest", spread)
    return placed.mapInArrow(pack, _PACKED)


def _distinct(ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, piece, occurrences) of the distinct ids of each piece, by id."""
    pieces = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    pairs, times = np.unique(ids.astype(np.int64) * len(edges) + pieces, return_counts=True)
    return pairs // len(edges), pairs % len(edges), times


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many pieces each id occurs."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        data, edges = text_bytes(batch["ids"])
        if len(data):
            counts = np.bincount(_distinct(data.copy().view("<u4"), edges // 4)[0], minlength=len(total))
            counts[: len(total)] += total
            total = counts
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["id", "n"])


def related_order(ids: np.ndarray, edges: np.ndarray, rarity: np.ndarray, mean_size: float, length: int) -> np.ndarray:
    """The order in which pieces fill sequences, each followed by its best unused neighbours.

    Piece ``k`` is ``ids[edges[k]:edges[k + 1]]``.  ``rarity`` is the weight of each id,
    ``mean_size`` the mean size of all pieces of all shards.
    """
    sizes = np.diff(edges)
    term, holder, times = _distinct(ids, edges)
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes[holder] / mean_size)
    weight = rarity[term] * times * (SATURATION + 1) / (times + damping)
    telling = weight > 0
    term, holder, weight = term[telling], holder[telling], weight[telling]
    begins = np.searchsorted(term, np.arange(len(rarity) + 1))
    by_piece = np.argsort(holder, kind="stable")
    terms_of = np.split(term[by_piece], np.cumsum(np.bincount(holder, minlength=len(sizes)))[:-1])
    order, used, filled, oldest, listed = [], np.zeros(len(sizes), bool), 0, 0, len(sizes)
    while len(order) < len(sizes):
        if len(sizes) - len(order) < 0.75 * listed:  # leave used pieces out of the index from now on
            left = ~used[holder]
            begins = np.append(0, np.cumsum(left))[begins]
            holder, weight, listed = holder[left], weight[left], len(sizes) - len(order)
        if filled % length == 0:
            while used[oldest]:
                oldest += 1
            chosen = np.array([oldest])
        else:
            own = terms_of[order[-1]]
            many = begins[own + 1] - begins[own]
            at = np.repeat(begins[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
            scores = np.bincount(holder[at], weight[at], len(sizes))
            unused = np.flatnonzero(~used)
            best = unused[np.argsort(-scores[unused], kind="stable")]
            chosen = best[: np.searchsorted(np.cumsum(sizes[best]), -filled % length) + 1]
        order.extend(chosen.tolist())
        used[chosen] = True
        filled += int(sizes[chosen].sum())
    return np.array(order)


def cut_sequences(sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut pieces laid end to end into sequences: for each part its piece, its place there, size, sequence and offset.

    Sequences have ``length`` ids; the rest is divided into decreasing powers of two.
    """
    ends = np.cumsum(sizes)
    whole, rest = divmod(int(ends[-1]), length)
    smaller = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    cuts = np.cumsum([0, *[length] * whole, *smaller])
    edges = np.union1d(cuts, ends)
    begin = edges[:-1]
    piece = np.searchsorted(ends, begin, "right")
    sequence = np.searchsorted(cuts, begin, "right") - 1
    return piece, begin - (ends - sizes)[piece], np.diff(edges), sequence, begin - cuts[sequence]
