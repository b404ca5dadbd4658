"""Standings in a network of partnerships against a dense matrix."""

import random

import numpy as np

from scorebook.plans.standing import partner_links, partnership_standing

SCHEMA = "player1 string, player2 string, runs long"


def solved(rows):
    names = sorted({name for a, b, runs in rows if a and b and a != b and runs for name in (a, b)})
    runs = np.zeros((len(names), len(names)))
    for a, b, together in rows:
        if a in names and b in names and a != b:
            runs[names.index(a), names.index(b)] += together
            runs[names.index(b), names.index(a)] += together
    handed = runs / runs.sum(axis=0)
    n = len(names)
    exact = np.linalg.solve(np.eye(n) - 0.85 * handed, np.full(n, 0.15 / n))
    return {name: ((runs[k] > 0).sum(), runs[k].sum(), exact[k]) for k, name in enumerate(names)}


def test_standing_equals_a_dense_solution(spark):
    pick = random.Random(3)
    chain = [(f"c{k}", f"c{k + 1}", 1 + 50 * (k % 2)) for k in range(12)]  # settles slowly
    star = [("hub", f"s{k}", pick.randint(1, 300)) for k in range(30)]
    rows = [*chain, *star, ("s1", "s2", 7), ("s2", "s1", 5), ("s3", "s3", 90), ("s4", None, 9), ("none", "s5", 0), ("far", "away", 2)]
    for scale in (1, 10):
        df = spark.createDataFrame([(a, b, runs * scale) for a, b, runs in rows], SCHEMA).repartition(3)
        found = {row.player: row for row in partnership_standing(partner_links(df)).collect()}
        want = solved(rows)
        assert found.keys() == want.keys()
        for name, (partners, runs, exact) in want.items():
            assert (found[name].partners, found[name].runs) == (partners, runs * scale)
            assert abs(found[name].standing - exact) <= 1e-4 * exact
        assert abs(sum(row.standing for row in found.values()) - 1) < 1e-9


def test_no_partnerships(spark):
    assert partnership_standing(partner_links(spark.createDataFrame([("a", "a", 3)], SCHEMA))).collect() == []
