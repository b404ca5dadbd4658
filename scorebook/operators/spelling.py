"""Find spellings of one name that differ by a few letters, without comparing all pairs.

Two texts at most ``k`` edits apart share one of the ``k + 1`` parts into which either can be
cut, shifted by at most ``k`` places.  Parts are joined by equality, and only pairs that
share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.session import shared_root

EDITS = 2


def similar_pairs(names: DataFrame, column: str = "name", edits: int = EDITS) -> DataFrame:
    """All pairs (``a`` < ``b``) of the distinct texts in ``column`` that are at most ``edits`` edits apart."""
    texts = names.select(F.col(column).alias("a")).where("a is not null").distinct().withColumn("size", F.char_length("a"))
    parts = edits + 1
    # Part k of a text of n letters goes from n * k div parts to n * (k + 1) div parts, counted from 0.
    cut = "substring(a, cast(n * k div {p} as int) + 1 + shift, cast(n * (k + 1) div {p} as int) - cast(n * k div {p} as int))".format(p=parts)
    own = texts.select("a", F.col("size").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("k"), F.lit(0).alias("shift"))
    own = own.select(F.col("a").alias("b"), "n", "k", F.expr(cut).alias("part"))
    tried = texts.select("a", F.explode(F.sequence(F.greatest(F.col("size") - edits, F.lit(0)), F.col("size") + edits)).alias("n"))
    tried = tried.select("a", "n", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("k"))
    tried = tried.select("a", "n", "k", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("shift"))
    tried = tried.where(f"cast(n * k div {parts} as int) + shift >= 0").select("a", "n", "k", F.expr(cut).alias("part")).distinct()
    pairs = tried.join(own, ["n", "k", "part"]).where("a < b or b < a").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.distinct().where(F.levenshtein("a", "b") <= edits)


def groups(links: DataFrame) -> DataFrame:
    """``name`` and ``leader``, the first name that links (``a``, ``b``) connect it with, for every linked name.

    Each round takes over the neighbours' leader and then the leader's own, so long chains of
    links take few rounds.
    """
    spark = links.sparkSession
    shared_root(spark)  # where the rounds are kept
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    leaders = both.select(F.col("a").alias("name")).distinct().withColumn("leader", F.col("name"))
    while True:
        named = leaders.select(F.col("name").alias("b"), "leader")
        near = both.join(named, "b").groupBy(F.col("a").alias("name")).agg(F.min("leader").alias("near"))
        taken = leaders.join(near, "name").select("name", "leader", F.least("leader", "near").alias("next"))
        above = leaders.select(F.col("name").alias("next"), F.col("leader").alias("top"))
        after = taken.join(above, "next").select("name", F.col("leader").alias("before"), F.least("next", "top").alias("leader")).checkpoint()
        if after.where("leader != before").isEmpty():
            return after.select("name", "leader")
        leaders = after.select("name", "leader")
