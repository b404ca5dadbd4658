"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (a, b).

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node it knows.  That keeps components together, halves their depth, and
    stops when every edge points at a root.  All steps are aggregations that combine
    before the shuffle and joins whose large keys can be split.
    """
    pairs = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("a", "low").alias("low"))
        large = (
            both.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), "low")
        small = large.join(least, F.col("a") == F.col("at"))
        hung = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))
        after = staged(hung.where("a != b").distinct())
        # Done when no node has two parents and no parent has one.
        depth = after.join(after.select(F.col("a").alias("inner")), F.col("b") == F.col("inner"), "left_semi")
        if depth.isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty():
            break
        pairs = after
    roots = after.select(F.col("b").alias("node")).distinct()
    return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
