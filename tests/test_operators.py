"""Distributed operators against brute-force versions on small inputs with hot groups and copies."""

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F
from scorebook.operators.positions import number_rows


def _numbering_input(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group holding about a third of the rows, plus nulls in the order column
        g = "hot" if rnd.random() < 0.34 else f"g{rnd.randrange(40)}"
        v = None if rnd.random() < 0.05 else rnd.randrange(1000)
        rows.append((g, v, i))
    return spark.createDataFrame(rows, "g string, v int, id int")


def test_number_rows_matches_row_number(spark):
    df = _numbering_input(spark)
    got = number_rows(df, [F.col("v").desc_nulls_last(), "id"], by=["g"], start=0, partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id")
    want = df.withColumn("pos", F.row_number().over(w))
    assert sorted(map(tuple, got.select("g", "id", "pos").collect())) == sorted(
        map(tuple, want.select("g", "id", "pos").collect())
    )


def test_number_rows_global_is_gap_free_and_independent_of_partitioning(spark):
    df = _numbering_input(spark, n=2000, seed=3)
    a = number_rows(df, ["v", "id"], start=100, partitions=5)
    b = number_rows(df.repartition(13), ["v", "id"], start=100, partitions=11)
    ids = sorted(r.pos for r in a.collect())
    assert ids == list(range(101, 2101))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def _balls(spark, seed=11):
    rnd = random.Random(seed)
    rows = []
    for g in range(30):
        n = rnd.randrange(1, 60)
        for pos in range(n):
            runs = rnd.choice([0, 0, 1, 1, 2, 4, 6])
            copies = 1 + (rnd.random() < 0.1) * rnd.randrange(1, 5)
            rows.extend([(g, pos // 6, pos % 6 + 1, runs)] * copies)
    # a long block of copies of one ball
    rows.extend([(99, 0, 1, 4)] * 500)
    rnd.shuffle(rows)
    return rows


def _brute(rows, threshold):
    by = {}
    for g, o, b, r in sorted(rows):
        by.setdefault(g, []).append(r)
    positions, crossing = {}, {}
    for g, runs in by.items():
        total = 0
        for i, r in enumerate(runs, 1):
            total += r
            positions.setdefault(g, []).append((i, total))
            if total >= threshold and g not in crossing:
                crossing[g] = i
    return positions, crossing


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "g string, v int")
    assert number_rows(df, ["v"]).count() == 0
    assert number_rows(df, ["v"], by=["g"]).count() == 0


def test_number_rows_keeps_a_callers_cache(spark):
    df = _numbering_input(spark, n=500).cache()
    df.count()
    number_rows(df, ["v", "id"]).count()
    number_rows(df, ["v", "id"], by=["g"]).count()
    assert df.is_cached
    df.unpersist()
