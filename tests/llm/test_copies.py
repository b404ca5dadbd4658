"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from scorebook.llm import golomb
from scorebook.llm.exact_dedup import duplicate_groups
from scorebook.llm.jaccard_join import near_duplicates, t_occurrence_groups
from scorebook.llm.repeated_text import remove_repeats
from scorebook.llm.suffixes import suffix_order


@pytest.mark.parametrize("high", [1, 7, 2**40, 2**64 - 1])
@pytest.mark.parametrize("n", [0, 1, 1000])
def test_golomb_round_trip(n, high):
    values = np.sort(np.random.default_rng(n).integers(0, high, n, dtype=np.uint64))
    low = int(values[0]) if n else 0
    assert (golomb.decode(golomb.encode(values, low), low) == values).all()


def test_exact_groups(docs, rows, nothing):
    groups = defaultdict(list)
    for k, text in rows:
        groups[(text or "").encode().lower()].append(k)
    want = {(k, max(ids), len(ids), k == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for k in ids}
    assert {tuple(row) for row in duplicate_groups(docs).collect()} == want
    assert duplicate_groups(nothing).count() == 0


def test_repeated_rows_and_null_ids_are_members(spark):
    table = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = {(row.doc_id, row.keep_id, row.group_size, row.kept) for row in duplicate_groups(table).collect()}
    assert found == {(1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)}


def brute_components(sets):
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, one in sets.items():
        for b, other in sets.items():
            if a < b and one and other and 100 * len(one & other) >= 80 * len(one | other) and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {k: root(k) for k in sets}


def test_near_duplicates(docs, rows, nothing):
    sets = {}
    for k, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    roots = brute_components(sets)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), roots[k]) for k in sets}
    assert near_duplicates(nothing).count() == 0


def test_shingles_are_told_apart_by_all_bits_of_their_hash(spark):
    # Made up for the test: the hashes of these texts have the same first 44 bits.
    one, other = "xah kim zxi lbr zip", "dgb gml tco uic lca"
    table = spark.createDataFrame([(1, one), (2, other), (3, f"{one} {other}"), (4, other.upper())], "doc_id long, text string")
    found = {tuple(row) for row in near_duplicates(table).collect()}
    assert found == {(1, 1, 1), (2, 1, 2), (3, 6, 3), (4, 1, 2)}


def test_t_occurrence_search_finds_every_link():
    random = np.random.default_rng(2)
    base = [set(random.choice(400, 60, replace=False).tolist()) for _ in range(6)]
    sets = [set(list(base[k % 6])[random.integers(0, 9) :]) | {500 + k} for k in range(60)]
    tokens = np.concatenate([sorted(one) for one in sets])
    groups = t_occurrence_groups(tokens, np.cumsum([0, *map(len, sets)]), np.array([len(one) for one in sets]))
    roots = brute_components(dict(enumerate(sets)))
    assert len(set(zip(groups.tolist(), roots.values()))) == len(set(groups.tolist())) == len(set(roots.values()))


def test_suffix_order():
    for letters in (1, 2, 200):
        text = np.random.default_rng(letters).integers(0, letters, 3000).astype(np.uint8)
        order = suffix_order(text, 50)
        starts = [text.tobytes()[k : k + 50] for k in order]
        assert sorted(order) == list(range(3000)) and starts == sorted(starts)


def test_repeated_passages(docs, rows, nothing):
    seen, want = set(), {}
    for k, text in rows:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, np.int8)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + 50] = 1
        seen.update(strings)
        kept = bytes(byte for byte, removed in zip(data, gone) if not removed)
        want[k] = len(data), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()
    found = {row.doc_id: tuple(row)[1:5] for row in remove_repeats(docs).collect()}
    assert found == want
    assert remove_repeats(nothing).count() == 0
