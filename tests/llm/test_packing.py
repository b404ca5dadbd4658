"""Packed sequences hold every token once, without padding, next to related text."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scorebook.llm import packing
from scorebook.llm.byte_tokens import ByteEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_encoder_equals_the_tokenizer(rows, tokenizer):
    odd = ["\n\n a", "a  b\n \n", "x \u00a0 y\u3000 z \u00a0\u00a0w", "it's <|endoftext|> ok's", "a <|endoftext|>\n b", "1 2  33,4 don't 'S 'll",
           "é" * 600 + " " + "b" * 700, "a\x1f b\x1c c", "tab\tx\r\n y", " ,a .b", "  x", "é é."]
    texts = [text for _, text in rows[:-1]] + odd
    with open(FILE, encoding="utf-8") as file:
        ids, offsets = ByteEncoder(file.read()).encode(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert found == [one.ids for one in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]


@pytest.mark.parametrize("length", [64, 1024])
def test_every_token_is_in_one_sequence(docs, rows, nothing, tokenizer, length):
    want = {k: [*one.ids, 0] for (k, _), one in zip(rows, tokenizer.encode_batch([text or "" for _, text in rows]))}
    found, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, FILE, 0, length).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.doc_tokens == len(want[row.doc_id])
        found[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, len(ids)))
    for key, pieces in found.items():
        pieces.sort()
        assert [start for start, _ in pieces] == np.cumsum([0, *[len(ids) for _, ids in pieces]])[:-1].tolist()
        assert [one for _, ids in pieces for one in ids] == want[key]
    assert found.keys() == want.keys()
    for pieces in sequences.values():
        pieces.sort()
        sizes = [size for _, size in pieces]
        assert [offset for offset, _ in pieces] == np.cumsum([0, *sizes])[:-1].tolist()
        assert sum(sizes) <= length and sum(sizes).bit_count() == 1
    assert packing.pack_documents(nothing, FILE, 0, length).count() == 0


def test_neighbours_follow_the_bm25_ranking():
    pick = np.random.default_rng(1)
    texts = [np.append(pick.integers(1 + 50 * (k % 3), 60 + 50 * (k % 3), pick.integers(1, 40)), 0) for k in range(60)]
    ids, edges = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    holders = np.array([sum(term in text for text in texts) for term in range(200)])
    rarity, mean = np.log1p((len(texts) - holders + 0.5) / (holders + 0.5)), len(ids) / len(texts)

    def score(query, text):
        times = [np.sum(text == term) for term in set(query.tolist())]
        damping = 1.2 * (0.25 + 0.75 * len(text) / mean)
        return sum(rarity[term] * n * 2.2 / (n + damping) for term, n in zip(set(query.tolist()), times))

    order = packing.related_order(ids.astype(np.uint32), edges, rarity, mean, 64).tolist()
    assert sorted(order) == list(range(60))
    filled, left = 0, set(range(60))
    while left:
        if filled % 64 == 0:
            chosen = [min(left)]
        else:
            ranked, chosen, room = sorted(left, key=lambda k: (-round(score(texts[seed], texts[k]), 9), k)), [], -filled % 64
            while ranked and room > 0:
                chosen.append(ranked.pop(0))
                room -= len(texts[chosen[-1]])
        assert order[: len(chosen)] == chosen
        order, seed, left = order[len(chosen) :], chosen[-1], left - set(chosen)
        filled += sum(len(texts[k]) for k in chosen)
