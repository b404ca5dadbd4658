"""The source mix against a plain calculation of budgets and chosen documents."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scorebook.llm import mixing


def shared_out(tokens, depth, weights, budget, epochs, path=()):
    """Budget of every leaf below ``path``: full children take all they can use, the others divide the rest by weight."""
    if len(path) == depth:
        return {path: budget}
    most = Counter()
    for leaf, held in tokens.items():
        if leaf[: len(path)] == path:
            most[leaf[: len(path) + 1]] += held * epochs
    parts, waiting = {}, set(most)
    while waiting:
        unit = (budget - sum(parts.values())) / sum(weights.get(child, 1) for child in waiting)
        full = {child for child in waiting if most[child] <= weights.get(child, 1) * unit}
        parts |= {child: most[child] if child in full else weights.get(child, 1) * unit for child in full or waiting}
        waiting = waiting - full if full else set()
    return {leaf: part for child in parts for leaf, part in shared_out(tokens, depth, weights, parts[child], epochs, child).items()}


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_mix_equals_a_plain_calculation(spark, broadcast_bytes):
    pick = random.Random(8)
    rows = []
    for top in "abc":
        for low in "xyz"[: pick.randint(1, 3)]:
            rows += [(top, low, pick.choice([1, 3, 40, None])) for _ in range(pick.choice([3, 30, 300]))]
    rows += [("c", None, 5)] * 20
    rows = [(k, *row, "clash") for k, row in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, low string, n long, leaf string").repartition(4)
    weights = {("a",): 3.7, ("b", "x"): 2.3, ("c", "y"): 0.31}
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, broadcast_bytes)
    try:
        mixed = mixing.mix(docs, {"top": F.col("top"), "low": F.col("low")}, 0.617, weights, F.col("n"), max_epochs=2, seed=5)
        found = Counter(row.doc.doc_id for row in mixed.collect())
    finally:
        spark.conf.set(setting, before)

    leaves = defaultdict(list)
    for doc, top, low, n, _ in rows:
        leaves[top, low or "\0"].append((doc, n or 0))
    held = {leaf: sum(n for _, n in docs) for leaf, docs in leaves.items()}
    want = Counter()
    for leaf, budget in shared_out(held, 2, weights, 0.617 * sum(held.values()), 2).items():
        whole = int(budget // held[leaf])
        order = F.shiftrightunsigned(F.xxhash64(F.lit(5), F.lit(whole), "id"), 2)
        ids = spark.createDataFrame(leaves[leaf], "id long, n long").orderBy(order).collect()
        room = budget - whole * held[leaf]
        for row in ids:
            room -= row.n
            want[row.id] += whole + (room >= 0)
    assert found == +want
