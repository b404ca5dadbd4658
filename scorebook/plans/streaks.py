"""Unbroken runs of good innings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_streaks(scorecard: DataFrame, least: int = 50) -> DataFrame:
    """Each player's longest runs of consecutive innings of ``least`` or more; several rows if equally long.

    Innings follow each other by match date, match and innings.  Within a streak, the place among
    all innings and the place among the good ones grow alike, so their difference names it.
    """
    order = ["match_date", "match_id", "innings"]
    good = F.col("runs") >= least
    career = Window.partitionBy("batter").orderBy(*order)
    placed = scorecard.withColumn("streak", F.row_number().over(career) - F.count_if(good).over(career)).where(good)
    streaks = placed.groupBy(F.col("batter").alias("player"), "streak").agg(
        F.min(F.struct(*order)).alias("first"),
        F.max("match_date").alias("last_date"),
        F.count(F.lit(1)).alias("length"),
        F.sum("runs").cast("long").alias("runs"),
    )
    longest = F.max("length").over(Window.partitionBy("player"))
    return streaks.withColumn("longest", longest).where("length = longest").select(
        "player",
        F.col("first.match_id").alias("first_match_id"),
        F.col("first.innings").alias("first_innings"),
        F.col("first.match_date").alias("first_date"),
        "last_date",
        "length",
        "runs",
    )
