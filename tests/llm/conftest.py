import random

import pytest

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "Té", "mu") for b in ("ri", "la", "so") for c in ("n", "st", "")]


@pytest.fixture(scope="session")
def rows():
    """Documents made up for the tests: copies, near copies, shared passages, null, empty, odd and long texts."""
    pick = random.Random(5)
    passage = " ".join(pick.choices(WORDS, k=60))
    texts = [None, "", " \n\t", "one", "One", "a b c", "A  b\nc", "\x00\x1f", "日本語 👍 text", "x" * 300, "x" * 300, "ab " * 400]
    for k in range(30):
        body = pick.choices(WORDS, k=pick.choice([3, 40, 120]))
        texts.append(" ".join(body) + ".")
        texts.append((" ".join(body) + ".").upper() if k % 3 else " ".join(body) + ".")
        if len(body) > 50:
            texts.append(" ".join([*body[:-2], "changed", "end"]))
            texts.append(" ".join([*body[:40], passage, *body[40:]]))
    texts.append(" ".join(pick.choices(WORDS, k=60_000)))
    return [(k, text) for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents with further columns, some of which have the names of results."""
    table = [(k, text, "en" if k % 3 else None, f"s{k % 5}", 1.0, "x") for k, text in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, score double, shard string").repartition(5)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
