"""Token ids of documents in ORC files, in id order, and the positions read back from them.

ORC stores the ids as run-length encoded integers in stripes that can be read side
by side.  Row indexes and a Bloom filter on the document id let a reader that wants
a few documents skip the other stripes (``read_tokens``).
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import shuffle_width, staged
from scorebook.llm.texts import byte_set, row_slices, span_hashes, text_bytes, word_spans

TABLE = "doc_id long, part int, place long, token_ids array<int>"
#: Words whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000
#: Text encoded at once: each of its distinct words is looked up once.
ENCODED_BYTES = 3 << 20
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}
#: Latin letters, then punctuation that neither starts a contraction nor a special token.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įĲ-ſ]*)([!-&(-/:;=>?@\[-`{-~]*)")
#: Byte-level vocabularies write each byte as a character: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
_NOT_BLANK = byte_set(b" \n")
_BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(_OTHERS)}
_SPACE = chr(_BYTE_LETTERS[32])


def as_byte_letters(piece: str) -> str:
    return piece.replace(" ", _SPACE) if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_LETTERS)


class SpanEncoder:
    """Encode texts piece by piece, remembering the ids of pieces seen before.

    ``plain`` matches the most frequent kind of new piece, letters with punctuation after
    them, in two groups that the tokenizer never joins.  They go straight to the
    tokenizer's model if that gives the ids of the full path for ``sample``, for a quarter
    of its time.
    """

    def __init__(self, definition: str, plain: re.Pattern, lower: bool, sample: list[str]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        self.plain, self.lower = plain, lower
        self.known: dict[int, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.direct = self._ids(sample) == [self._joined(*plain.fullmatch(piece).groups()) for piece in sample]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<i4").tobytes() for one in found]

    def _joined(self, letters: str, others: str) -> bytes:
        return self._part(letters.lower() if self.lower else letters) + self._part(others)

    def _part(self, part: str) -> bytes:
        """Ids of letters or of punctuation: few, next to the words that they make together."""
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) > REMEMBERED_WORDS // 2:
                self.parts = {"": b""}
            ids = self.parts[part] = array("i", [one.id for one in self.tokenize(as_byte_letters(part))]).tobytes()
        return ids

    def _learn(self, pieces: dict[int, str]) -> None:
        """Remember the ids of new pieces, given by their hashes."""
        rest = {}
        for key, piece in pieces.items():
            plain = self.plain.fullmatch(piece) if self.direct else None
            if plain:
                self.known[key] = self._joined(*plain.groups())
            else:
                rest[key] = piece
        if rest:
            self.known.update(zip(rest, self._ids(list(rest.values()))))

    def encode_spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans end to end, and where each text's ids start (one more at the end).

        ``first`` is the number of each text's first span, with one more at the end."""
        if not len(starts):
            return np.zeros(0, "<i4"), np.zeros(len(first), np.int64)
        hashes = span_hashes(data, starts, ends, fold_case=False)
        order = np.argsort(hashes)
        new_word = np.diff(hashes[order], prepend=hashes[order[0]] + np.uint64(1)) != 0
        which = np.empty(len(hashes), np.int64)
        which[order] = np.cumsum(new_word) - 1
        example = order[new_word]
        keys = hashes[example].tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        unknown = {
            key: data[starts[k] : ends[k]].tobytes().decode()
            for key, k in zip(keys, example.tolist())
            if key not in self.known
        }
        self._learn(unknown)
        ids = [self.known[key] for key in keys]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        counts = sizes[which]
        ends_at = np.concatenate([[0], np.cumsum(counts)])
        from_pool = (np.cumsum(sizes) - sizes)[which] - ends_at[:-1]
        pool = np.frombuffer(b"".join(ids), "<i4")
        return pool[np.repeat(from_pool, counts) + np.arange(ends_at[-1])], ends_at[first]


class WordEncoder(SpanEncoder):
    """Encode texts word by word.

    Right for tokenizers that never join characters across blanks and give blanks
    no ids of their own; ``remembers`` tells whether a tokenizer is one, and texts
    are encoded whole when it is not.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition, _PLAIN, True, ["Abcde", "THEREFORE,", "Éléphantß!!", "ñandú).", "|", "A"])
        whole, *parts = self._ids(["a b\nc", "a", "b", "c"])
        self.remembers = whole == b"".join(parts) and self._ids([" ", "\n"]) == [b"", b""]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (one more at the end)."""
        if not self.remembers:
            ids = self._ids([text or "" for text in texts.to_pylist()])
            return np.frombuffer(b"".join(ids), "<i4"), np.cumsum([0, *map(len, ids)]) // 4
        data, offsets = text_bytes(texts)
        return self.encode_spans(data, *word_spans(data, offsets, _NOT_BLANK))


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition; a worker builds it once."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def write_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write ``doc_id``, ``part``, ``place`` and ``token_ids`` of every row to ORC files under ``path``.

    Rows are in ascending id order across parts and within each (null ids first,
    rows with the same id by a hash of their text).  Each text's ids are followed
    by ``end_id``; a null text is an empty one.  ``tokenizer_file`` is a definition
    for the tokenizers library on the machine that starts the job; it travels to
    the workers, and so may hold at most 64 MB.  An empty table writes no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read((64 << 20) + 1)
    if len(definition) > 64 << 20:
        raise ValueError(f"{tokenizer_file} is larger than 64 MB")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, part, place = encoder(shared.value).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last in row_slices(text_bytes(batch["text"])[1], ENCODED_BYTES):
                rows = batch.slice(first, last - first)
                ids, offsets = encode_texts(rows["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array(np.full(len(rows), part, np.int32)),
                        pa.array(np.arange(place, place + len(rows))),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))),
                    ],
                    ["doc_id", "part", "place", "token_ids"],
                )
                place += len(rows)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange(shuffle_width(docs), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, TABLE).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str, ids: list[int] | None = None) -> DataFrame:
    """The token table, or only the documents in ``ids``, reading the stripes that may hold them."""
    table = spark.read.schema(TABLE).orc(path)
    return table if ids is None else table.where(F.col("doc_id").isin(ids))


def token_positions(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of a token table.

    The checksum is that of the ids as little-endian 32-bit integers.  Positions are
    summed within each part and shifted by the total of the parts before it.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"]
            offsets = ids.offsets.to_numpy()
            data = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["place"], pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(sums, pa.int64())],
                ["doc_id", "part", "place", "n_tokens", "ids_crc32"],
            )

    rows = staged(tokens.mapInArrow(measure, "doc_id long, part int, place long, n_tokens long, ids_crc32 long"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = parts.select(
        F.col("part").alias("of_part"),
        F.coalesce(F.sum("total").over(before.orderBy("part")), F.lit(0)).alias("offset"),
    )
    within = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("place")), F.lit(0))
    return (
        rows.withColumn("within", within)
        .join(offsets, F.col("part") == F.col("of_part"))
        .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
