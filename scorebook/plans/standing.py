"""Standing of batters in the network of their partnerships.

Every player hands its standing on to its partners, in the proportion of the runs scored
together, until nothing moves any more.  Each round is a join and an aggregation over the
links; a few rounds at a time are written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.session import shared_root

#: Part of a player's standing that its partners hand on; the rest is the same for everyone.
HANDED_ON = 0.85
ROUNDS_AT_ONCE = 5


def partner_links(partnerships: DataFrame) -> DataFrame:
    """``player``, ``partner`` and their ``runs`` together, in both directions, from ``player1``, ``player2`` and ``runs``.

    Names paired with themselves or with nobody, and pairs without runs, are left out."""
    pairs = partnerships.where("player1 != player2").groupBy(
        F.least("player1", "player2").alias("player"), F.greatest("player1", "player2").alias("partner")
    )
    links = pairs.agg(F.sum("runs").alias("runs")).where("runs > 0")
    return links.unionByName(links.select(F.col("partner").alias("player"), F.col("player").alias("partner"), "runs"))


def partnership_standing(links: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """``player``, ``partners``, ``runs`` and ``standing``; all standings add up to 1.

    Each is within ``tolerance`` of the exact solution, as a share of it.  In terms of
    standing per run, a round brings all players closer to the solution by the factor
    ``HANDED_ON`` at least, so what the last rounds changed bounds what is still missing.
    """
    shared_root(links.sparkSession)
    links = links.checkpoint()
    players = links.groupBy("player").agg(F.count(F.lit(1)).alias("partners"), F.sum("runs").alias("runs")).checkpoint()
    size = players.agg(F.count(F.lit(1)).alias("n"), F.sum("runs").alias("runs")).first()
    if not size.n:
        return players.withColumn("standing", F.lit(0.0))
    giver = players.select(F.col("player").alias("giver"), F.col("runs").alias("of"))
    shares = links.join(giver, F.col("partner") == F.col("giver")).select("player", "partner", (F.col("runs") / F.col("of")).alias("share"))
    shares = shares.checkpoint()
    # Without the equal part, standing would be in proportion to runs: a good place to start.
    now = players.withColumn("standing", F.col("runs") / F.lit(float(size.runs)))
    missing = HANDED_ON**ROUNDS_AT_ONCE / (1 - HANDED_ON**ROUNDS_AT_ONCE)
    while True:
        after = now.select("player", "standing")
        for _ in range(ROUNDS_AT_ONCE):
            received = shares.join(after.select(F.col("player").alias("giver"), "standing"), F.col("partner") == F.col("giver"))
            after = received.groupBy("player").agg(
                (F.lit((1 - HANDED_ON) / size.n) + F.lit(HANDED_ON) * F.sum(F.col("standing") * F.col("share"))).alias("standing")
            )
        now = now.withColumnRenamed("standing", "before").drop("moved").join(after, "player")
        now = now.withColumn("moved", F.abs(F.col("standing") - F.col("before")) / F.col("runs")).drop("before").checkpoint()
        change = now.agg(F.max("moved").alias("moved"), F.max(F.col("runs") / F.col("standing")).alias("runs")).first()
        if change.moved * change.runs * missing <= tolerance:
            return now.drop("moved")
