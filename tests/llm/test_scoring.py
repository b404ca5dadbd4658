"""Language scores against brute force; the classifiers by held-out accuracy on labelled test documents."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm import jobs, quality, toxicity
from scorebook.llm.labelled import labelled_sample
from scorebook.llm.ngram_model import score_documents


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores(docs, rows, order):
    words = {k: re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) for k, text in rows}

    def grams(of):
        return Counter(tuple(of[i : i + n]) for n in range(1, order + 1) for i in range(len(of) - n + 1))

    own = {k: grams(of) for k, of in words.items()}
    corpus, total = sum(own.values(), Counter()), sum(map(len, words.values()))
    for row in score_documents(docs, order=order).collect():
        of = words[row.doc_id]

        def score(gram):
            rest = corpus[gram] - own[row.doc_id][gram]
            if len(gram) == 1:
                return math.log(max(rest, 1) / max(total - len(of), 1))
            before = corpus[gram[:-1]] - own[row.doc_id][gram[:-1]]
            return math.log(rest / max(before, 1)) if rest else math.log(0.4) + score(gram[1:])

        want = sum(score(tuple(of[max(0, k - order + 1) : k + 1])) for k in range(len(of)))
        assert row.n_words == len(of) and math.isclose(row.log_score, want, rel_tol=1e-9, abs_tol=1e-9)
        assert (row.mean_log_score is None) == (not of)


def test_common_pairs_in_senseless_order_score_lower(spark, tmp_path):
    # Made up for the test: both pairs of words in the last text are common, but no other text has them in a row.
    texts = ["a b c", "x b y"] * 6 + ["a b y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    scores = {row.doc_id: row.log_score for row in jobs.language_scores(spark, str(tmp_path)).collect()}
    assert scores[0] > scores[12] + 0.5


def test_nothing_to_score(nothing):
    assert score_documents(nothing).count() == 0


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, job, label, least):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label)
    tested = job(spark, root).where("held_out").join(labels, "doc_id").selectExpr(f"avg(int(predicted = {label}))")
    assert tested.first()[0] >= least


def test_untrained_models_score_odd_texts(spark, docs, nothing):
    labels = spark.createDataFrame([], "doc_id long, good int")
    sample = labelled_sample(docs, labels, "good", labels.doc_id.isNotNull())
    for scored in (
        lambda table: quality.score_quality(table, quality.train(*sample)),
        lambda table: toxicity.score_toxicity(table, toxicity.train(*sample)),
    ):
        found = scored(docs)
        assert found.where("score between 0 and 1").count() == docs.count()
        assert found.select("doc.*").columns == docs.columns
        assert scored(nothing).count() == 0


def test_quality_does_not_depend_on_neighbours():
    network = quality.train(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    texts = ["A short text, once.", "abc", "", "abcabcabcabc", "c", "A short text, once.", *["ends in the same way"] * 4, None, "way"]
    alone = [network.score(pa.array([text], pa.string()))[0] for text in texts]
    assert network.score(pa.array(texts)) == pytest.approx(alone, abs=1e-6)


def test_offending_sentences_are_located(spark):
    # Made up for the test: "grob" marks the toxic documents.
    texts = [f"Été number {k}. {'You grob one!' if k % 2 else 'You kind one!'} Fine {k % 7} day." for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    model = toxicity.train(*labelled_sample(docs, labels, "toxic", docs.doc_id >= 0))
    for row in toxicity.score_toxicity(docs, model).collect():
        found = [row.doc.text[one.start : one.end] for one in row.sentences]
        assert found == (["You grob one"] if row.doc.doc_id % 2 else [])


def test_sample_is_bounded_by_bytes(spark):
    texts = [(k, "x" * size) for k, size in enumerate([5, 900, 20, 20, 30, 300_000])] + [(2, "again")]
    docs = spark.createDataFrame([*texts, (9, None), (None, "y")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as good").distinct()
    for most, sizes in [(10**6, [5, 5, 20, 20, 30, 900, 300_000]), (1000, [5, 5, 20, 20, 30, 900]), (50, [5, 5, 20, 20]), (49, [5, 5]), (4, [])]:
        found, values, weights = labelled_sample(docs, labels, "good", docs.doc_id >= 0, most_bytes=most)
        assert sorted(len(text.as_py()) for text in found) == sizes and len(values) == len(weights) == len(sizes)
