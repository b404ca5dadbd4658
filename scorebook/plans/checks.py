"""Data checks over the raw cricket tables: what the reports drop or read specially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.schemas import ORDINARY_EXTRA_MARKERS


def unmatched_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match id that has balls but no match row: balls, innings and runs.
    Aggregated per match first, so the anti-join sees one row per match."""
    per_match = deliveries.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("innings").alias("innings"),
        F.sum("total_runs").cast("long").alias("runs"),
    )
    return per_match.join(matches.select("match_id"), "match_id", "left_anti")


def duplicate_ball_rows(deliveries: DataFrame) -> DataFrame:
    """Ball positions (match, innings, over, ball) held by more than one row."""
    return (
        deliveries.groupBy("match_id", "innings", "over_no", "ball_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def non_striker_dismissals(deliveries: DataFrame) -> DataFrame:
    """Rows where the dismissed player is not the striker."""
    return deliveries.filter(F.col("player_out").isNotNull() & (F.col("player_out") != F.col("batter"))).select(
        "match_id", "innings", "over_no", "ball_no", "batter", "non_striker", "player_out", "dismissal_kind"
    )


def extra_type_profile(deliveries: DataFrame) -> DataFrame:
    """Every raw extra_type value (NULL included) with its row count and how reports read it."""
    ordinary = F.col("extra_type").isNull() | F.col("extra_type").isin(*ORDINARY_EXTRA_MARKERS)
    return (
        deliveries.groupBy("extra_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("reads_as", F.when(ordinary, F.lit("ordinary")).otherwise(F.col("extra_type")))
    )


def unmapped_team_names(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Team names of match rows with no short code, and in how many matches each appears."""
    names = matches.select(F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team_name"))
    counted = names.groupBy("team_name").agg(F.count(F.lit(1)).alias("matches"))
    return counted.join(teams.select("team_name"), "team_name", "left_anti")
