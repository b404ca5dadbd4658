"""Find benchmark passages in documents with one Aho-Corasick automaton.

The automaton holds every window of benchmark words.  A document is normalised
and scanned once, however many windows there are; hits are mapped back to words
and to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.llm.staging import staged

WINDOW_WORDS = 13
#: Benchmark text searched for at once.  Every worker builds the automaton, which takes some 50 bytes a byte of window text.
PART_BYTES = 4_000_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if _WORD.match(bytes([c])) else 32 for c in range(256))
RESULTS = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    keep: list[str] | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of the benchmark.

    Words are runs of digits, letters and non-ASCII characters, compared after
    lower-casing A-Z.  A passage is ``window`` consecutive words of an item, or the
    whole item when it has fewer.  Returns ``doc`` (the row, or the columns in
    ``keep``), ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids of
    the items found, as text, sorted) and ``spans`` (character offsets of the runs
    of hit words in the original text).  A null or empty text has no words and no
    hits; items without words match nothing, and those without id are searched for but
    not listed in ``items``.  An empty benchmark hits nothing.

    The benchmark goes to the workers in parts of at most ``part_bytes`` of text (an
    item is never divided); documents are scanned once for each part.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    items = items.where(F.col("text").isNotNull())
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in keep or docs.columns]).alias("doc"),
        F.col(text_column).alias("text"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<int>").alias("edges"),
    )
    parts = _in_parts(((row.item, row.text) for row in items.toLocalIterator()), part_bytes)
    part = next(parts, [])
    while following := next(parts, None):
        rows = staged(_scan(rows, benchmark_windows(part, window), "text string, edges array<int>"))
        part = following
    return _scan(rows, benchmark_windows(part, window), "")


def _in_parts(items: Iterable[tuple[str | None, str]], part_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """Consecutive items of at most ``part_bytes`` of text together; a longer one is a part of its own."""
    part, size = [], 0
    for item, text in items:
        more = len(text.encode())
        if part and size + more > part_bytes:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += more
    if part:
        yield part


def _scan(rows: DataFrame, windows: dict[str, tuple[int, list[str]]], also: str) -> DataFrame:
    """Add the hits of ``windows`` to those that ``rows`` has from earlier parts; ``also`` names columns for the next part."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)
    results = T.StructType.fromDDL(", ".join(filter(None, [RESULTS, also])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_windows(batch["text"], automaton(shared.value), batch["items"], batch["edges"])
            found["text"] = batch["text"]
            yield pa.RecordBatch.from_arrays([batch["doc"], *(found[name] for name in results.names)], ["doc", *results.names])

    return rows.mapInArrow(run, T.StructType([rows.schema["doc"], *results.fields]))


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the document's words lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def normalise(text: str) -> list[bytes]:
    """The lower-cased words of a text."""
    return text.encode().translate(_FOLD).split()


def benchmark_windows(items: Iterable[tuple[str | None, str]], window: int) -> dict[str, tuple[int, list[str]]]:
    """Each distinct window, padded with blanks: its number of words and the items that hold it."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        words = normalise(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            part = words[k : k + window]
            holders = found.setdefault(_padded(part), (len(part), []))[1]
            if item is not None and item not in holders:
                holders.append(item)
    return found


def _padded(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


_built: tuple[dict | None, ahocorasick.Automaton | None] = (None, None)


def automaton(windows: dict[str, tuple[int, list[str]]]) -> ahocorasick.Automaton:
    """The automaton of the windows; a worker builds it once and keeps it for its next tasks."""
    global _built
    if _built[0] != windows:
        made = ahocorasick.Automaton()
        for pattern, found in windows.items():
            made.add_word(pattern, found)
        if windows:
            made.make_automaton()
        _built = (windows, made)
    return _built[1]


def find_windows(
    texts: pa.Array, finder: ahocorasick.Automaton, known_items: pa.Array, known_edges: pa.Array
) -> dict[str, pa.Array]:
    """Result columns for one batch of texts, and the ``edges`` of the runs of hit words.

    ``known_items`` and ``known_edges`` hold what was found in each text before.
    """
    counts, hits, items, spans, edges = [], [], [], [], []
    for value, before, runs in zip(texts, known_items.to_pylist(), known_edges.to_pylist()):
        text = value.as_py() or ""
        words = normalise(text)
        line = _padded(words)
        matches = list(finder.iter(line)) if len(finder) else []
        counts.append(len(words))
        if not matches and not runs:
            hits.append(0)
            for column in (items, spans, edges):
                column.append([])
            continue
        change = np.zeros(len(words) + 1, np.int64)
        change[runs[::2]] += 1
        change[runs[1::2]] -= 1
        blanks = np.cumsum(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        for end, (length, _) in matches:
            last = blanks[end] - 1
            change[last - length] += 1
            change[last] -= 1
        hit = np.cumsum(change)[:-1] > 0
        hits.append(int(hit.sum()))
        items.append(sorted({*before, *(item for _, (_, holders) in matches for item in holders)}))
        edges.append(np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist())
        spans.append(_original_spans(text, edges[-1]))
    return {
        "n_words": pa.array(counts, pa.int64()),
        "n_hit": pa.array(hits, pa.int64()),
        "items": pa.array(items, pa.list_(pa.string())),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        "edges": pa.array(edges, pa.list_(pa.int32())),
    }


def _original_spans(text: str, edges: list[int]) -> list[dict[str, int]]:
    """Character offsets in the original text of each run of hit words."""
    data = text.encode()
    places = [match.span() for match in _WORD.finditer(data)]
    found, at, chars = [], 0, 0
    for first, last in zip(edges[::2], edges[1::2]):
        offsets = []
        for byte in (places[first][0], places[last - 1][1]):
            chars += len(data[at:byte].decode())
            at = byte
            offsets.append(chars)
        found.append({"start": offsets[0], "end": offsets[1]})
    return found
