"""Exact n-gram Jaccard join: which documents share at least four fifths of their word shingles.

1. Tasks send the shingle hashes of their documents, compressed, to the owners of
   hash ranges; owners answer with those that several documents hold, and how many do.
   A document with too few shared shingles can have no partner and is done.
2. The others are grouped into families: documents that share one of their rarest
   shingles, of which any linked pair has one in common.
3. In each family a T-occurrence search finds every document that reaches the
   required overlap: short inverted lists are merged, the longest are only probed for
   what the short ones leave possible (DivideSkip).

Texts with the same words travel as one from the start, and large families are cut
into blocks that meet in pairs, so no task receives a whole group of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm import golomb
from scorebook.llm.components import components
from scorebook.llm.exchange import owner_starts, slices
from scorebook.llm.staging import shuffle_width, staged
from scorebook.llm.texts import byte_set, gram_hashes, mix, row_slices, text_bytes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_ROWS = 500
HASH_BITS = 44
_ROW_BITS = 64 - HASH_BITS
_SHINGLES_PER_SENDER = 2_000_000
_IS_WORD = byte_set(b" \t\n\v\f\r")
_EVERYONE = (1 << _ROW_BITS) - 1
#: Tells equal words at different places of a text apart.
_PLACE = np.uint64(0xD1B54A32D192ED03)
_SENT = pa.schema(
    [("sender", pa.int64()), ("owner", pa.int64()), ("code", pa.binary()), ("holders", pa.binary()), ("rows", pa.binary())]
)
_SENT_DDL = "sender long, owner long, code binary, holders binary, rows binary"
SetFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray | None]]
#: Sets of at most so many shingles are linked only if they are equal.
_FEW = 3
_ROW = np.dtype([("id", "<i8"), ("known", "?"), ("size", "<i8"), ("words", "<i8"), ("sum", "<u8"), ("sent", "?")])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Words are runs of anything but ASCII blanks, compared after lower-casing A-Z.  A
    document's set holds its distinct runs of five words, or its whole sequence of
    words when it has fewer.  Two documents are linked when the shared shingles are
    at least 80 percent of all that either has; a component is everything that links
    connect, named by its smallest id.  Texts without words (null, empty) have no
    shingles and are alone.  Rows with the same words are in one component; a row
    without id gets the component of its links.  An empty table gives an empty result.
    """
    owners = shuffle_width(docs)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    profile = staged(shared_members(rows, shingle_sets, owners, PERCENT))
    sets = staged(profile.where("shared is not null").select("words", "n_shingles", "shared", "prefix").dropDuplicates(["words"]))
    linked = components(_links(sets, _families(sets)))
    with_words = profile.where("n_shingles > 0")
    named = with_words.groupBy("words").agg(F.min("doc_id").alias("first_id"))
    named = named.join(linked, F.col("words") == F.col("node"), "left").withColumn("root", F.coalesce("root", "words"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id")).withColumnRenamed("root", "of")
    found = named.join(smallest, F.col("root") == F.col("of")).select(F.col("words").alias("same"), "component_id")
    return (
        with_words.join(found, F.col("words") == F.col("same"))
        .select("doc_id", "n_shingles", "component_id")
        .unionByName(profile.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def shared_members(rows: DataFrame, sets: SetFunction, owners: int, percent: int) -> DataFrame:
    """Hash every text's members and find those that other rows have too.

    ``rows`` has ``doc_id`` and ``text``; ``sets`` is a function like ``shingle_sets``,
    whose second result may be None: then no two rows are taken for the same, and
    members are told apart by ``HASH_BITS`` bits only.
    Returns for each row ``doc_id``, ``n_shingles`` (members), ``words`` (the row's own
    hash) and, when at least ``percent`` of its members and at least one are shared,
    ``shared``: their hashes of ``HASH_BITS`` bits, rarest first.  Where a row has few
    members, the other bits come from the sum of all its hashes, so that only equal sets agree.
    """
    answers = rows.mapInArrow(_send(owners, sets), _SENT_DDL).groupBy("owner").applyInArrow(_answer(owners), _SENT_DDL)
    return answers.groupBy("sender").applyInArrow(
        _profile(owners, percent), "doc_id long, n_shingles long, words long, shared array<long>, prefix int"
    )


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hash, row) packed in one integer each, distinct and sorted; and what is known of each row.

    That is a hash of its words (0: none), and the number and sum of its distinct shingle hashes of 64 bits.
    """
    packed, whole, info = [], np.zeros(len(texts), np.uint64), np.zeros(len(texts), _ROW)
    data, offsets = text_bytes(texts)
    for first, last in row_slices(offsets):
        part = offsets[first : last + 1]
        words, starts = word_hashes(data[part[0] : part[-1]], part - part[0], _IS_WORD)
        counts = np.diff(starts)
        some = np.flatnonzero(counts)
        if not len(some):
            continue
        place = np.arange(len(words)) - np.repeat(starts[:-1], counts)
        sums = np.add.reduceat(mix(words + place.astype(np.uint64) * _PLACE), starts[some])
        whole[first + some] = mix(sums + counts[some].astype(np.uint64)) | np.uint64(1)
        grams, gram_starts = gram_hashes(words, starts, SHINGLE_WORDS)
        short = some[counts[some] < SHINGLE_WORDS]
        hashes = np.concatenate([grams, whole[first + short]])
        rows = np.concatenate([np.repeat(np.arange(last - first), np.diff(gram_starts)), short]) + first
        order = np.argsort(hashes, kind="stable")  # equal hashes of a row become neighbours
        hashes, rows = hashes[order], rows[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))
        hashes, rows = hashes[new], rows[new]
        info["size"] += np.bincount(rows, minlength=len(texts))
        np.add.at(info["sum"], rows, hashes)
        packed.append(np.unique(hashes >> np.uint64(_ROW_BITS) << np.uint64(_ROW_BITS) | rows.astype(np.uint64)))
    info["words"] = whole.view(np.int64)
    return np.sort(np.concatenate(packed)) if packed else np.zeros(0, np.uint64), info


def _send(owners: int, sets: SetFunction):
    """Each distinct hash goes to its owner once, with the row that holds it or, if several do, with their number."""

    def flush(ids: list, packed: list, infos: list, sender: int) -> Iterator[pa.RecordBatch]:
        ids, info = pa.concat_arrays(ids), np.concatenate(infos)
        _, first = np.unique(info["words"], return_index=True)
        sends = np.zeros(len(info), bool)
        sends[first] = True
        every = np.sort(np.concatenate(packed))
        row = (every & np.uint64(_EVERYONE)).astype(np.int64)
        info["id"], info["known"] = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
        info["sent"] = sends
        every, row = every[sends[row]], row[sends[row]]
        hashes = every >> np.uint64(_ROW_BITS)
        start = np.flatnonzero(np.diff(hashes, prepend=np.uint64(1 << 63)))
        count = np.diff(np.append(start, len(hashes)))
        several = np.repeat(count > 1, count)
        inner = [hashes[several].tobytes(), row[several].astype("<u4").tobytes()]
        yield _sent(sender, -1 - sender, inner[0], inner[1], info.tobytes())
        holder = np.where(count > 1, _EVERYONE, row[start]).astype("<u4")
        for owner, low, high, code in slices(hashes[start], owners, HASH_BITS):
            counts = np.minimum(count[low:high], 255).astype(np.uint8)
            yield _sent(sender, owner, code, holder[low:high].tobytes(), counts.tobytes())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, packed, infos, rows, held = [], [], [], 0, 0
        sender = TaskContext.get().partitionId() << 24
        for batch in batches:
            for first, last in row_slices(text_bytes(batch["text"])[1]):
                found, info = sets(batch["text"][first:last])
                if info is None:
                    info = np.zeros(last - first, _ROW)
                    info["words"] = np.arange(rows, rows + last - first)
                    info["size"] = np.bincount((found & np.uint64(_EVERYONE)).astype(np.int64), minlength=last - first)
                ids.append(batch["doc_id"][first:last])
                packed.append(found + np.uint64(rows))
                infos.append(info)
                rows, held = rows + last - first, held + len(found)
                if held >= _SHINGLES_PER_SENDER or rows >= _EVERYONE // 2:
                    yield from flush(ids, packed, infos, sender)
                    ids, packed, infos, rows, held, sender = [], [], [], 0, 0, sender + 1
        if rows:
            yield from flush(ids, packed, infos, sender)

    return send


def _sent(sender: int, owner: int, code: bytes, holders: bytes, rows: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((sender, owner, code, holders, rows), _SENT)], schema=_SENT)


def _answer(owners: int):
    """Keep of every slice the hashes that two rows or more hold, with how many (255: or more)."""

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        owner = key[0].as_py()
        if owner < 0:  # what a sender tells itself
            return table
        low = owner_starts(owners, HASH_BITS)[owner]
        hashes = [golomb.decode(code.as_py(), low) for code in table["code"]]
        counts = [np.frombuffer(count.as_py(), np.uint8) for count in table["rows"]]
        distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.minimum(np.bincount(place, np.concatenate(counts), len(distinct)), 255).astype(np.uint8)[place]
        kept, at = [], 0
        for sender, values, holders in zip(table["sender"], hashes, table["holders"]):
            shared = total[at : at + len(values)]
            at += len(values)
            keep = shared > 1
            holder = np.frombuffer(holders.as_py(), "<u4")[keep]
            kept.append((sender.as_py(), owner, golomb.encode(values[keep], low), holder.tobytes(), shared[keep].tobytes()))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), _SENT)], schema=_SENT)

    return answer


def _profile(owners: int, percent: int):
    """Put a sender's answers together: its rows, and the shared shingles, rarest first, of those that may have partners."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("words", pa.int64()), ("shared", pa.list_(pa.int64())), ("prefix", pa.int32())]
    )

    def profile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        starts, hashes, holders, counts = owner_starts(owners, HASH_BITS), [], [], []
        for row in table.to_pylist():
            if row["owner"] < 0:
                info = np.frombuffer(row["rows"], _ROW)
                inner = np.frombuffer(row["code"], np.uint64), np.frombuffer(row["holders"], "<u4")
            else:
                hashes.append(golomb.decode(row["code"], starts[row["owner"]]))
                holders.append(np.frombuffer(row["holders"], "<u4"))
                counts.append(np.frombuffer(row["rows"], np.uint8))
        if hashes:
            value, holder, count = np.concatenate(hashes), np.concatenate(holders), np.concatenate(counts)
            several = holder == _EVERYONE
            order = np.argsort(value[several])
            where = np.searchsorted(value[several][order], inner[0])
            inner_count = count[several][order][where] if len(inner[0]) else np.zeros(0, np.uint8)
            value = np.concatenate([value[~several], inner[0]])
            holder = np.concatenate([holder[~several], inner[1]]).astype(np.int64)
            count = np.concatenate([count[~several], inner_count])
        else:
            value, holder, count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint8)
        shared = np.bincount(holder, minlength=len(info))
        needed = np.maximum(-(-percent * info["size"] // 100), 1)
        chosen = info["sent"] & (info["size"] > 0) & (shared >= needed)
        keep = chosen[holder]
        value, holder, count = value[keep], holder[keep], count[keep]
        value = value | np.where(info["size"] <= _FEW, info["sum"] << np.uint64(HASH_BITS), np.uint64(0))[holder]
        value = value[np.lexsort((value, count, holder))].astype(np.int64)
        ends = np.cumsum(np.where(chosen, shared, 0))
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, ends).astype(np.int32), mask=np.append(~chosen, False)), pa.array(value)
        )
        ids = pa.array(info["id"], mask=~info["known"])
        # Any partner shares one of the size - needed + 1 rarest shingles; the unshared ones are the rarest.
        prefix = (shared - needed + 1).astype(np.int32)
        return pa.Table.from_arrays([ids, pa.array(info["size"]), pa.array(info["words"]), lists, pa.array(prefix)], schema=schema)

    return profile


def _families(sets: DataFrame) -> DataFrame:
    """``node`` and ``root``: sets that may be linked have the same root."""
    tokens = sets.select("words", F.explode(F.slice("shared", F.lit(1), F.col("prefix"))).alias("token"))
    first = tokens.groupBy("token").agg(F.min("words").alias("b"), F.max("words").alias("other")).where("b != other")
    stars = tokens.join(first.select(F.col("token").alias("of"), "b"), F.col("token") == F.col("of"))
    return components(stars.select(F.col("words").alias("a"), "b").distinct())


def _links(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Edges (a, b) that connect exactly what links of 80 percent connect."""
    families = staged(families)
    blocks = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("words"), F.col("blocks")).cast("int")
    placed = (
        sets.join(families, F.col("words") == F.col("node"))
        .join(blocks.withColumnRenamed("root", "of"), F.col("root") == F.col("of"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("own != other or blocks = 1")
        .select(
            "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "words", "n_shingles", "shared"
        )
    )
    return placed.groupBy("root", "i", "j").applyInArrow(_search, "a long, b long")


def _search(table: pa.Table) -> pa.Table:
    names = table["words"].to_numpy()
    shared = table["shared"].combine_chunks()
    roots = t_occurrence_groups(shared.flatten().to_numpy(), np.cumsum([0, *map(len, shared)]), table["n_shingles"].to_numpy())
    return pa.table({"a": names, "b": names[roots]})


def t_occurrence_groups(tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set the number of a set it is connected with, the same for all that links connect.

    Set ``k`` is ``tokens[offsets[k]:offsets[k + 1]]`` and has ``sizes[k]`` members in
    all; those not listed occur in no other set.
    """
    sets = len(sizes)
    holder = np.repeat(np.arange(sets), np.diff(offsets))
    _, token = np.unique(tokens, return_inverse=True)
    order = np.argsort(token, kind="stable")
    lists, lengths = holder[order], np.bincount(token)
    begins = np.cumsum(lengths) - lengths
    group = np.arange(sets)
    for query in range(sets):
        if (group == group[0]).all():
            break
        own = token[offsets[query] : offsets[query + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        needed = -(-PERCENT * int(sizes[query]) // 100)
        probes = min(needed - 1, int(needed / (0.01 * np.log2(max(lengths[own].max(), 2)) + 1)), len(own) // 2) if len(own) else 0
        short, long = own[: len(own) - probes], own[len(own) - probes :]
        many = lengths[short]
        at = np.repeat(begins[short] - np.cumsum(many) + many, many) + np.arange(many.sum())
        found = np.bincount(lists[at], minlength=sets)
        possible = np.flatnonzero((found >= needed - probes) & (group != group[query]))
        if not len(possible):
            continue
        overlap = found[possible]
        for one in long:
            members = lists[begins[one] : begins[one] + lengths[one]]
            place = np.minimum(np.searchsorted(members, possible), len(members) - 1)
            overlap = overlap + (members[place] == possible)
        union = sizes[query] + sizes[possible] - overlap
        linked = possible[100 * overlap >= PERCENT * union]
        if len(linked):
            joined = np.isin(group, np.append(group[linked], group[query]))
            group[joined] = group[joined].min()
    return group
