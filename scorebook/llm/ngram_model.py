"""Score documents with a stupid-backoff n-gram model of the whole corpus.

The counts are a table partitioned by a hash of the n-gram.  Blocks of documents
send their distinct n-grams there, each partition adds up its counts, and the counts
come back to the blocks, where they are joined to the n-grams of each document and
summed.  Rows carry many n-grams at once, as compressed sorted arrays, so the join
moves a few bytes for each.  A document's own n-grams are taken off the counts, so
it is scored by what the rest of the corpus says.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm import golomb
from scorebook.llm.exchange import owner_starts, slices
from scorebook.llm.staging import shuffle_width
from scorebook.llm.texts import byte_set, gram_hashes, row_slices, text_bytes, word_hashes

ORDER = 3
BACKOFF = 0.4
#: N-grams are told apart by so many bits of their hashes.
HASH_BITS = 56
#: Documents of a block are counted together; a block holds about so many bytes of text.
BLOCK_BYTES = 8 << 20
_IS_WORD = byte_set(b" \t\n\v\f\r")
_COUNTS = "block int, owner int, code binary, counts binary, n long, words long"
_SCHEMA = pa.schema(
    [("block", pa.int32()), ("owner", pa.int32()), ("code", pa.binary()), ("counts", pa.binary()), ("n", pa.int64()), ("words", pa.int64())]
)


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (natural logarithm, summed) and ``mean_log_score`` for every row.

    A word scores its n-gram's count over that of the n-gram without it; where the rest
    of the corpus lacks the n-gram, 0.4 times the score of the next shorter one; a word
    found nowhere else counts once.  Words are runs of anything but ASCII blanks,
    compared after lower-casing A-Z; n-grams never cross documents.  A text without words
    (null, empty) has a sum of 0 and no mean.  An empty table gives an empty result.
    """
    owners = shuffle_width(docs)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(owners, -(-size // BLOCK_BYTES))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int"))
    sent = placed.groupBy("block").applyInArrow(_count(owners, order), _COUNTS)
    totals = sent.groupBy("owner").applyInArrow(_add_up(owners), _COUNTS)
    return (
        placed.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(_score(order), "doc_id long, n_words long, log_score double, mean_log_score double")
    )


def row_grams(texts: pa.ChunkedArray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: hashes of all n-grams, and each row's first one (one more at the end)."""
    data, offsets = text_bytes(texts)
    parts = []
    for first, last in row_slices(offsets):
        part = offsets[first : last + 1]
        words, starts = word_hashes(data[part[0] : part[-1]], part - part[0], _IS_WORD)
        parts.append([gram_hashes(words, starts, size) for size in range(1, order + 1)])
    every = []
    for grams in zip(*parts):
        counts = np.concatenate([np.diff(starts) for _, starts in grams])
        hashes = np.concatenate([hashes for hashes, _ in grams]) >> np.uint64(64 - HASH_BITS)
        every.append((hashes, np.append(0, np.cumsum(counts))))
    return every


def _count(owners: int, order: int):
    def count(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        grams = row_grams(table["text"], order)
        values, counts = np.unique(np.concatenate([hashes for hashes, _ in grams]), return_counts=True)
        words = len(grams[0][0])
        sent = {owner: (code, _packed(counts[low:high])) for owner, low, high, code in slices(values, owners, HASH_BITS)}
        # Every owner hears from every block, and so knows the number of words of the corpus.
        nothing = golomb.encode(values[:0]), b""
        return _table([(block, owner, *sent.get(owner, nothing), 0, words) for owner in range(owners)])

    return count


def _table(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
    return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _SCHEMA)], schema=_SCHEMA)


def _packed(counts: np.ndarray) -> bytes:
    """Counts in one byte each; those over 254 follow in eight."""
    large = counts[counts > 254].astype("<i8")
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + large.tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", offset=n)
    return counts


def _add_up(owners: int):
    def add_up(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        owner = key[0].as_py()
        low = owner_starts(owners, HASH_BITS)[owner]
        values = [golomb.decode(code.as_py(), low) for code in table["code"]]
        counts = [_unpacked(count.as_py(), len(part)) for count, part in zip(table["counts"], values)]
        distinct, place = np.unique(np.concatenate(values), return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)[place]
        parts = np.split(totals, np.cumsum([len(part) for part in values])[:-1])
        # The block knows its n-grams; only their totals go back, in the same order.
        words = sum(table["words"].to_pylist())
        return _table(
            [(block.as_py(), owner, b"", _packed(part), len(part), words) for block, part in zip(table["block"], parts)]
        )

    return add_up


def _score(order: int):
    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        answers = sorted((row["owner"], row["counts"], row["n"], row["words"]) for row in totals.to_pylist())
        counts = np.concatenate([_unpacked(part, n) for _, part, n, _ in answers])
        grams = row_grams(docs["text"], order)
        starts = [first for _, first in grams]
        words = np.diff(starts[0])
        sums = backoff_sums(starts, _elsewhere(grams, counts), answers[0][3])
        mean = np.divide(sums, words, out=np.zeros(len(docs)), where=words > 0)
        return pa.table(
            {"doc_id": docs["doc_id"], "n_words": words, "log_score": sums, "mean_log_score": pa.array(mean, mask=words == 0)}
        )

    return score


def _elsewhere(grams: list[tuple[np.ndarray, np.ndarray]], counts: np.ndarray) -> list[np.ndarray]:
    """How often each n-gram occurs in other rows of the corpus; ``counts`` has the totals of the distinct ones, by hash."""
    hashes = np.concatenate([one for one, _ in grams])
    rows = np.concatenate([np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first)) for _, first in grams])
    # One sort joins the totals to the n-grams and, as it keeps the order of rows, counts those of each row.
    order = np.argsort(hashes, kind="stable")
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(order)]
    found = counts[np.cumsum(new, dtype=np.int32) - 1]
    del hashes
    new[1:] |= rows[1:] != rows[:-1]
    found -= np.diff(np.append(np.flatnonzero(new), len(order)))[np.cumsum(new, dtype=np.int32) - 1]
    rest = np.empty(len(order), np.int64)
    rest[order] = found
    return np.split(rest, np.cumsum([len(one) for one, _ in grams])[:-1])


def backoff_sums(starts: list[np.ndarray], rest: list[np.ndarray], corpus_words: int) -> np.ndarray:
    """Summed log scores of each row.

    For every length there are each row's first n-gram (one more at the end) and the
    occurrences of each n-gram in other rows."""
    first = starts[0]
    lengths = np.diff(first)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - first[row]
    others = np.maximum(corpus_words - lengths, 1)
    best = np.log(np.maximum(rest[0], 1) / others[row])
    for size in range(2, len(starts) + 1):
        ends = np.flatnonzero(place >= size - 1)  # the words at which these n-grams end
        found, before = rest[size - 1], rest[size - 2][_has_next(starts[size - 2])]
        best[ends] = np.where(
            found > 0, np.log(np.maximum(found, 1) / np.maximum(before, 1)), np.log(BACKOFF) + best[ends]
        )
    return np.bincount(row, best, len(lengths))


def _has_next(starts: np.ndarray) -> np.ndarray:
    """Which n-grams are followed by a word of the same row: all but each row's last."""
    keep = np.ones(starts[-1], bool)
    keep[starts[1:][np.diff(starts) > 0] - 1] = False
    return keep
