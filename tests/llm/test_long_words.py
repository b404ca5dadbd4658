"""Two words for which sums of powers modulo 2^64 are equal are still told apart."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorebook.llm import ngram_model, token_files
from scorebook.llm.jaccard_join import near_duplicates


@pytest.fixture(scope="module")
def pair():
    """Made up for the test: words of 1,024 letters."""
    x, y = "a", "b"
    for _ in range(10):
        x, y = x + y, y + x
    return x, y


def test_they_are_no_duplicates(spark, pair):
    texts = [*pair, *[" ".join(word) for word in pair], " ".join(pair[0]).upper()]
    found = near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    components = {row.doc_id: row.component_id for row in found}
    assert components[0] == 0 and components[1] == 1 and components[4] == components[2]


def test_they_score_apart(spark, pair):
    table = spark.createDataFrame([(0, pair[0]), (1, pair[0]), (2, pair[0]), (3, pair[1])], "doc_id long, text string")
    scores = {row.doc_id: row.log_score for row in ngram_model.score_documents(table).collect()}
    assert scores[0] == scores[1] > scores[3]


def test_they_have_token_ids_of_their_own(spark, pair, workdir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(spark.createDataFrame([*enumerate(pair)], "doc_id long, text string"), file, workdir, end_id=2)
    want = [np.array([*one.ids, 2], "<u4") for one in Tokenizer.from_file(file).encode_batch(list(pair))]
    found = token_files.token_positions(token_files.read_tokens(spark, workdir)).orderBy("doc_id").collect()
    assert [row.ids_crc32 for row in found] == [zlib.crc32(ids.tobytes()) for ids in want]
