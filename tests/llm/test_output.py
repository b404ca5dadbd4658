"""Token files, benchmark passages, mixing, shards and the whole pipeline."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from scorebook.llm import decontaminate, mixing, sharding, token_files
from pyspark.sql import functions as F


def test_token_round_trip(spark, docs, rows, nothing, workdir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, file, workdir, end_id=2)
    table = token_files.read_tokens(spark, workdir)
    encoded = Tokenizer.from_file(file).encode_batch([text or "" for _, text in rows], add_special_tokens=False)
    start, want = 0, {}
    for (k, _), one in zip(rows, encoded):
        ids = [*one.ids, 2]
        want[k] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert {row.doc_id: tuple(row)[1:] for row in token_files.token_positions(table).collect()} == want
    assert token_files.read_tokens(spark, workdir, [7]).first().token_ids == [*encoded[7].ids, 2]
    token_files.write_tokens(nothing, file, f"{workdir}-none", end_id=2)
    assert token_files.token_positions(token_files.read_tokens(spark, f"{workdir}-none")).count() == 0


def test_benchmark_passages(spark, docs):
    item = "the Quick brown-fox; jumps over 13 lazy dogs and runs far away from here"
    table = spark.createDataFrame(
        [(1, f"Été! {item.upper()} then"), (2, "short item"), (3, "a short, ITEM b"), (4, None), (5, item[:40])],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(10, item), (9, "Short item"), (8, None), (None, "b")], "item_id long, text string")
    found = {row.doc.doc_id: row for row in decontaminate.benchmark_overlap(table, items).collect()}
    assert {k: (row.n_words, row.n_hit, row["items"]) for k, row in found.items()} == {
        1: (17, 15, ["10"]), 2: (2, 2, ["9"]), 3: (4, 3, ["9"]), 4: (0, 0, []), 5: (8, 0, []),
    }
    span = found[1].spans[0]
    assert found[1].doc.text[span.start : span.end] == item.upper()
    assert decontaminate.benchmark_overlap(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_a_benchmark_in_parts_finds_the_same(spark, docs, rows):
    texts = [text.split() for _, text in rows if text and len(text.split()) > 20]
    passages = [" ".join(words[k : k + 18]) for k in (0, 6, 12) for words in texts[:12]]
    items = spark.createDataFrame([*enumerate(passages), (99, "one"), (98, None)], "item_id long, text string")
    whole, parts = (
        sorted(tuple(row) for row in decontaminate.benchmark_overlap(docs, items, keep=["doc_id"], part_bytes=size).collect())
        for size in (10**6, 1200)
    )
    assert whole == parts and max(row[2] for row in whole) >= 30


def test_shards_have_equal_bytes(docs, rows, nothing):
    small = docs.where("length(text) < 1000 or text is null")
    placed = sharding.shard_by_bytes(small, 4).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in placed:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += len((row.doc.text or "").encode()) + 16
    assert len(placed) == small.count()
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 1200
    assert sharding.shard_by_bytes(nothing, 4).count() == 0


def test_shortage_goes_to_siblings_first(spark, nothing):
    held = {("a", "x"): 10, ("a", "y"): 500, ("b", "x"): 500, ("b", "y"): 500}
    table = [(100 * n + k, *path) for n, (path, many) in enumerate(held.items(), start=1) for k in range(many)]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(table)], "doc_id long, old long, top string, low string")
    levels = {"top": F.col("top"), "low": F.col("low")}
    mixed = mixing.mix(docs, levels, 400 / 1510, {("b", "y"): 3.0}, tokens=F.lit(1), max_epochs=2)
    counts = {tuple(row.node): row["count"] for row in mixed.groupBy("node").count().collect()}
    # The small source gives all it has, twice; its sibling takes the rest of their half.
    assert counts == pytest.approx({("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 50, ("b", "y"): 150}, abs=1)
    assert mixing.mix(nothing, {"source": F.col("source")}, 0.5).count() == 0


@pytest.mark.parametrize("excluded", [("a", "x"), ("a", "x", "1")])
def test_excluded_sources_take_no_budget(spark, excluded):
    held = {("a", "x", "1"): 500, ("a", "y", "1"): 10, ("b", "x", "1"): 600}
    leaves = spark.createDataFrame([(list(path), many) for path, many in held.items()], "node array<string>, held long")
    budgets = mixing.leaf_budgets(leaves, 3, 0.5, {excluded: 0.0}, 1).collect()
    assert {tuple(row.node): row.budget for row in budgets} == pytest.approx({("a", "y", "1"): 10, ("b", "x", "1"): 545})


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{word}{k}" for word in "one two three four five six seven".split()) for k in range(40)]
    table = [(None if k % 2 else 7, text, "en", "s") for k, text in enumerate([*texts, texts[0], texts[1]])]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.text for row in kept.collect()) == sorted(texts)
    # The mix takes its share of them, not all or none.
    mixed = corpus_pipeline.mix_sources(spark, docs.where("doc_id is null"), "")
    assert mixed.columns == docs.columns and 12 <= mixed.count() < 21


@pytest.mark.parametrize("known", [[], [(1, None)], [(0, 0), (2, 0), (3, 0)]])
def test_quality_filter_without_examples_keeps_all(spark, docs, tmp_path, known):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(known, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.warns(UserWarning, match="keeps all documents"):
        assert corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).count() == docs.count()


def test_pipeline_stages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sharded = corpus_pipeline.run(spark, root)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert 0 < sharded.count() == sharded.select("doc_id").distinct().count() < docs.count()
