"""League tables and match checks that need each ball once, and bowling figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.cricket import count_where, is_ball_faced, is_credited_wicket, season_year
from scorebook.functions.ratios import rounded_ratio
from scorebook.operators.positions import number_rows

BALL_KEYS = ["match_id", "innings", "over_no", "ball_no"]
ALL_OUT = 10
BALLS_PER_INNINGS = 120


def _charged_to_bowler() -> Column:
    return F.coalesce(F.col("extra_type").isin("wides", "noballs"), F.lit(False))


def distinct_balls(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Each ball once with ``columns``; repeated rows of a ball are copies of one another."""
    return deliveries.select(*BALL_KEYS, *columns).distinct()


def bowling_figures(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Balls, runs conceded, wickets and economy per bowler and season year.

    Wides and no-balls are no balls of the over but their runs are the bowler's; byes,
    leg byes and penalties are not.  Repeated rows count every time.
    """
    charged = _charged_to_bowler()
    per_match = deliveries.groupBy("match_id", F.col("bowler").alias("player")).agg(
        count_where(~charged).alias("balls"),
        F.sum(F.col("batter_runs") + F.when(charged, F.col("extra_runs")).otherwise(0)).alias("runs_conceded"),
        count_where(is_credited_wicket("dismissal_kind")).alias("wickets"),
    )
    seasons = matches.select("match_id", season_year("match_date").alias("season_year"))
    totals = (
        per_match.join(seasons, "match_id")
        .groupBy("season_year", "player")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("balls", "runs_conceded", "wickets")])
    )
    return totals.withColumn("economy", rounded_ratio(F.col("runs_conceded"), F.col("balls"), scale=6))


def partnerships(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs and balls of each batting pair for each wicket of an innings.

    The ball on which a wicket falls belongs to the partnership it ends.
    """
    balls = distinct_balls(deliveries, "batter", "non_striker", "extra_type", "total_runs", "player_out")
    earlier = (
        Window.partitionBy("match_id", "innings")
        .orderBy("over_no", "ball_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = balls.withColumn("wicket", (F.count("player_out").over(earlier) + 1).cast("int"))
    sums = pairs.groupBy(
        "match_id",
        "innings",
        "wicket",
        F.least("batter", "non_striker").alias("player1"),
        F.greatest("batter", "non_striker").alias("player2"),
    ).agg(F.sum("total_runs").cast("long").alias("runs"), count_where(is_ball_faced("extra_type")).alias("balls"))
    seasons = matches.select("match_id", season_year("match_date").alias("season_year"))
    return sums.join(seasons, "match_id").select(
        "match_id", "innings", "wicket", "player1", "player2", "season_year", "runs", "balls"
    )


def result_check(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Whether the balls of each match bear out its recorded winner and margin."""
    totals = (
        distinct_balls(deliveries, "batting_team", "total_runs", "player_out")
        .groupBy("match_id", "batting_team")
        .agg(F.sum("total_runs").alias("runs"), F.count("player_out").alias("outs"))
    )
    rows = matches.select("match_id", "team1", "team2", "winning_team", "won_by", "margin")
    for n in ("1", "2"):
        side = totals.select(
            "match_id",
            F.col("batting_team").alias(f"team{n}"),
            F.col("runs").alias(f"team{n}_runs"),
            F.col("outs").alias(f"outs{n}"),
        )
        rows = rows.join(side, ["match_id", f"team{n}"], "left")
    won1, won2 = F.col("winning_team") == F.col("team1"), F.col("winning_team") == F.col("team2")
    lead = F.when(won1, F.col("team1_runs") - F.col("team2_runs")).when(won2, F.col("team2_runs") - F.col("team1_runs"))
    no_balls = F.col("team1_runs").isNull() | F.col("team2_runs").isNull()
    in_hand = F.lit(ALL_OUT) - F.when(won1, F.col("outs1")).when(won2, F.col("outs2"))
    found = rows.withColumn("lead", lead).withColumn(
        "feed_margin",
        F.when(no_balls, None).when(F.col("won_by") == "Runs", lead).when(F.col("won_by") == "Wickets", in_hand),
    )
    tied = (F.col("lead") == 0) & (F.col("won_by") != "SuperOver")
    status = (
        F.when(F.col("winning_team").isNull(), "no_result")
        .when(no_balls, "no_balls")
        .when(F.col("lead").isNull() | (F.col("lead") < 0) | tied, "wrong_winner")
        .when(~F.col("feed_margin").eqNullSafe(F.col("margin")), "wrong_margin")
        .otherwise("confirmed")
    )
    return found.select(
        "match_id", "winning_team", "won_by", "margin", "team1_runs", "team2_runs", "feed_margin", status.alias("status")
    )


def _team(name: str) -> Column:
    return F.regexp_replace(F.trim(name), " +", " ")


def standings(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """League table of every season: results, points and net run rate per team.

    A side that is all out is taken to have faced its full 120 balls.  Matches without
    a winner give a point each and stay out of the run rate.
    """
    innings = (
        distinct_balls(deliveries, "batting_team", "extra_type", "total_runs", "player_out")
        .groupBy("match_id", "innings", _team("batting_team").alias("team"))
        .agg(
            F.sum("total_runs").alias("runs"),
            F.when(F.count("player_out") >= ALL_OUT, BALLS_PER_INNINGS)
            .otherwise(count_where(~_charged_to_bowler()))
            .alias("balls"),
        )
    )
    scores = innings.groupBy("match_id", "team").agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    team1, team2 = _team("team1"), _team("team2")
    sides = matches.select(
        "match_id",
        season_year("match_date").alias("season_year"),
        _team("winning_team").alias("winner"),
        F.inline(F.array(*[F.struct(a.alias("team"), b.alias("other")) for a, b in ((team1, team2), (team2, team1))])),
    )
    scored = sides.join(scores, ["match_id", "team"], "left").join(
        scores.select("match_id", F.col("team").alias("other"), F.col("runs").alias("runs_against"), F.col("balls").alias("balls_against")),
        ["match_id", "other"],
        "left",
    )
    decided = F.col("winner").isNotNull()
    table = scored.groupBy("season_year", "team").agg(
        F.count(F.lit(1)).alias("played"),
        count_where(F.col("winner") == F.col("team")).alias("won"),
        count_where(F.col("winner") != F.col("team")).alias("lost"),
        count_where(~decided).alias("no_result"),
        *[F.sum(F.when(decided, F.col(c))).alias(c) for c in ("runs", "balls", "runs_against", "balls_against")],
    )

    def rate(runs: str, balls: str) -> Column:
        return F.when(F.col(balls) > 0, F.col(runs) * 6 / F.col(balls))

    table = table.select(
        "season_year",
        "team",
        "played",
        "won",
        "lost",
        "no_result",
        (F.col("won") * 2 + F.col("no_result")).alias("points"),
        (rate("runs", "balls") - rate("runs_against", "balls_against")).alias("net_run_rate"),
    )
    order = [F.col("points").desc(), F.col("net_run_rate").desc_nulls_last(), F.col("team").asc()]
    ranked = number_rows(table, order, by=["season_year"])
    return ranked.select("season_year", F.col("pos").cast("int").alias("pos"), *table.columns[1:])
