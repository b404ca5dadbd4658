"""Season reports over ball-by-ball data.

Every report follows the same shape, chosen for scale:

* aggregate the ball rows first, on keys that include ``match_id`` (partial
  aggregation combines map-side, so a hot batter or a replayed block of rows
  never gathers in one task);
* only then join the much smaller aggregate to ``matches`` (an inner join, so
  balls of unknown matches drop out); the planner broadcasts ``matches`` when
  its size allows and shuffles otherwise;
* rank with :func:`scorebook.operators.positions.number_rows`, which spreads a
  season over many tasks instead of one.

Inputs are DataFrames with the declared schemas of :mod:`scorebook.schemas`.
``extra_type`` may be raw: every rule reads empty text and 'NA' as an ordinary ball.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.cricket import (
    count_where,
    is_ball_faced,
    is_batter_out,
    is_credited_wicket,
    is_not_wide,
    opponent,
    season_year,
)
from scorebook.functions.dates import report_date
from scorebook.functions.ratios import rounded_ratio
from scorebook.operators.milestones import ball_positions, first_crossing
from scorebook.operators.positions import number_rows
from scorebook.schemas import TEAM_CODES, TEAMS
from scorebook.session import new_work_dir

INNINGS_KEYS = ["match_id", "innings", "batter"]


def match_attributes(matches: DataFrame) -> DataFrame:
    """The match columns the reports carry, plus ``season_year``."""
    return matches.select(
        "match_id",
        "match_date",
        "season",
        "venue",
        "team1",
        "team2",
        season_year("match_date").alias("season_year"),
    )


def enriched_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every ball row of a known match, raw columns unchanged, with its match attributes."""
    m = match_attributes(matches)
    cols = deliveries.columns + ["match_date", "season", "venue", "team1", "team2", "season_year"]
    return deliveries.join(m, "match_id", "inner").select(*cols)


def balls_of(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """The ball rows of chosen matches, picked before anything is aggregated."""
    return deliveries.join(matches.select("match_id"), "match_id", "left_semi")


BATTING_STATS = ["runs", "balls_faced", "fours", "sixes", "dismissals"]


def batting_stats() -> list[Column]:
    """What a batter made of a group of balls: runs, balls faced, fours, sixes and dismissals."""
    return [
        F.sum("batter_runs").cast("long").alias("runs"),
        count_where(is_ball_faced("extra_type")).alias("balls_faced"),
        count_where(F.col("batter_runs") == 4).alias("fours"),
        count_where(F.col("batter_runs") == 6).alias("sixes"),
        count_where(is_batter_out("player_out", "batter")).alias("dismissals"),
    ]


def innings_scorecard(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per batter innings (match, innings, batter): runs, balls faced,
    fours, sixes and dismissals, with batting side, opponent, venue and date.

    Balls faced exclude wides and penalties; a dismissal counts only when the
    striker is the one out.  Repeated rows count every time.
    """
    # Grouping by the batting side too keeps the pass over the ball rows a hash
    # aggregate (a string maximum would force a sort of every row); the side of
    # an innings is then the largest of the few sides left per innings.
    per_side = deliveries.groupBy(*INNINGS_KEYS, "batting_team").agg(*batting_stats())
    per_innings = per_side.groupBy(*INNINGS_KEYS).agg(
        F.max("batting_team").alias("batting_team"), *[F.sum(c).cast("long").alias(c) for c in BATTING_STATS]
    )
    m = match_attributes(matches)
    return per_innings.join(m, "match_id", "inner").select(
        "match_id",
        "innings",
        "batter",
        "batting_team",
        opponent("batting_team", "team1", "team2").alias("opponent"),
        "venue",
        "match_date",
        "season",
        "season_year",
        "runs",
        "balls_faced",
        "fours",
        "sixes",
        "dismissals",
    )


def batting_table(scorecard: DataFrame, by: Sequence[str] = ("season_year",), avg_basis: str = "dismissals") -> DataFrame:
    """Batting totals per player (and ``by``) from innings rows, ranked by runs.

    ``average`` divides runs by dismissals; ``avg_basis='not_outs'`` divides by
    innings minus dismissals instead.  Both ratios are rounded half up to two
    places and NULL when the divisor is zero.
    """
    by = list(by)
    totals = scorecard.groupBy(F.col("batter").alias("player"), *by).agg(
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("innings"),
        F.sum("dismissals").cast("long").alias("dismissals"),
        F.sum("runs").cast("long").alias("runs"),
        F.max("runs").cast("long").alias("high_score"),
        F.sum("balls_faced").cast("long").alias("balls_faced"),
        count_where(F.col("runs") >= 100).alias("hundreds"),
        count_where(F.col("runs").between(50, 99)).alias("fifties"),
        F.sum("fours").cast("long").alias("fours"),
        F.sum("sixes").cast("long").alias("sixes"),
    )
    not_outs = F.col("innings") - F.col("dismissals")
    if avg_basis == "dismissals":
        divisor = F.col("dismissals")
    elif avg_basis == "not_outs":
        divisor = not_outs
    else:
        raise ValueError("avg_basis must be 'dismissals' or 'not_outs'")
    table = totals.select(
        *by,
        "player",
        "matches",
        "innings",
        not_outs.alias("not_outs"),
        "runs",
        "high_score",
        rounded_ratio(F.col("runs"), divisor).alias("average"),
        "balls_faced",
        rounded_ratio(F.col("runs"), F.col("balls_faced"), scale=100).alias("strike_rate"),
        "hundreds",
        "fifties",
        "fours",
        "sixes",
    )
    ranked = number_rows(table, [F.col("runs").desc(), F.col("player").asc()], by=by)
    cols = [*by, F.col("pos").cast("int").alias("pos")] + [c for c in table.columns if c not in by]
    return ranked.select(*cols)


def season_leaderboard(deliveries: DataFrame, matches: DataFrame, avg_basis: str = "dismissals") -> DataFrame:
    """Season batting table: one row per player and season year, ranked within the year."""
    return batting_table(innings_scorecard(deliveries, matches), ("season_year",), avg_basis)


def season_label_leaderboard(
    deliveries: DataFrame, matches: DataFrame, label: str = "2007/08", avg_basis: str = "dismissals"
) -> DataFrame:
    """The season table for matches whose season label equals ``label`` exactly."""
    chosen = matches.filter(F.col("season") == label)
    return season_leaderboard(balls_of(deliveries, chosen), chosen, avg_basis)


def career_table(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Batting table over all seasons together, one row per player."""
    return batting_table(innings_scorecard(deliveries, matches), by=())


def top_n(report: DataFrame, n: int = 20, pos: str = "pos") -> DataFrame:
    """The rows ranked ``n`` or better in each group of a ranked report."""
    return report.filter(F.col(pos) <= n)


def team_codes_frame(spark: SparkSession, codes=TEAM_CODES) -> DataFrame:
    """A teams table built from fixed (team_name, team_code) pairs."""
    return spark.createDataFrame(list(codes), TEAMS)


def with_team_code(df: DataFrame, name_col: str, teams: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the team_code whose team_name equals ``name_col`` exactly, else the name."""
    codes = teams.select(F.col("team_name").alias("__team"), F.col("team_code").alias("__code"))
    joined = df.join(codes, df[name_col] == codes["__team"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__code"), F.col(name_col))).drop("__team", "__code")


def milestone_innings(
    deliveries: DataFrame,
    matches: DataFrame,
    teams: DataFrame,
    threshold: int = 100,
    balls_col: str = "balls_to_100",
    min_runs: int = 0,
) -> DataFrame:
    """Innings whose running score reaches ``threshold``, ranked within the season
    by balls taken to get there (wides excluded; every other ball, penalties
    included, counts).  Runs, fours and sixes cover the whole innings, which must
    total ``min_runs`` at least.

    Innings that total less than the threshold are dropped first, so only the balls
    of the few others are put in order."""
    staged = new_work_dir(deliveries.sparkSession, "milestone_innings")
    innings_scorecard(deliveries, matches).where(F.col("runs") >= max(min_runs, threshold)).write.parquet(staged)
    scorecard = deliveries.sparkSession.read.parquet(staged)
    balls = deliveries.filter(is_not_wide("extra_type")).join(scorecard.select(*INNINGS_KEYS), INNINGS_KEYS, "left_semi")
    crossing = first_crossing(balls, INNINGS_KEYS, ["over_no", "ball_no"], "batter_runs", threshold)
    rows = crossing.join(scorecard, INNINGS_KEYS, "inner")
    rows = with_team_code(rows, "opponent", teams, "against")
    ranked = number_rows(
        rows.select(
            "season_year",
            F.col("batter").alias("player"),
            "runs",
            F.col("position").cast("int").alias(balls_col),
            "fours",
            "sixes",
            "against",
            "venue",
            "match_date",
            "match_id",
            "innings",
        ),
        [balls_col, "match_date", "match_id", "innings", "player"],
        by=["season_year"],
    )
    return ranked.select(
        "season_year",
        F.col("pos").cast("int").alias("pos"),
        "player",
        "runs",
        balls_col,
        "fours",
        "sixes",
        "against",
        "venue",
        report_date("match_date").alias("match_date"),
    )


def fastest_centuries(deliveries: DataFrame, matches: DataFrame, teams: DataFrame, min_runs: int = 100) -> DataFrame:
    """Every century of at least ``min_runs`` runs, ranked within its season by balls taken to reach 100."""
    return milestone_innings(deliveries, matches, teams, 100, "balls_to_100", min_runs)


def fastest_fifties(deliveries: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Every innings reaching 50, ranked within its season by balls taken."""
    return milestone_innings(deliveries, matches, teams, 50, "balls_to_50")


def in_calendar_year(matches: DataFrame, year: int) -> DataFrame:
    """Matches played in ``year``, written as a date range so the scan can skip data."""
    return matches.filter(
        (F.col("match_date") >= F.lit(f"{year:04d}-01-01").cast("date"))
        & (F.col("match_date") < F.lit(f"{year + 1:04d}-01-01").cast("date"))
    )


def century_innings(deliveries: DataFrame, matches: DataFrame, min_runs: int = 100) -> DataFrame:
    """Every batter innings of at least ``min_runs`` runs (exactly 100 qualifies)."""
    return innings_scorecard(deliveries, matches).filter(F.col("runs") >= min_runs).select(
        "match_id", "innings", "batter", "season_year", "runs"
    )


def ball_progression(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Each batter's balls in an innings (wides excluded), numbered in order, with the
    running score after each ball.  Repeated rows are numbered one after the other."""
    balls = deliveries.filter(is_not_wide("extra_type")).join(
        matches.select("match_id"), "match_id", "left_semi"
    )
    out = ball_positions(balls, INNINGS_KEYS, ["over_no", "ball_no"], "batter_runs")
    return out.select(
        "match_id",
        "innings",
        "batter",
        F.col("position").cast("int").alias("ball_index"),
        "over_no",
        "ball_no",
        F.col("batter_runs").cast("int").alias("batter_runs"),
        F.col("running_total").cast("long").alias("running_runs"),
    )


def season_player_counts(
    deliveries: DataFrame, matches: DataFrame, player_col: str, condition: Column, value: str
) -> DataFrame:
    """Rows meeting ``condition`` per player and season year, ranked by count then player."""
    per_match = (
        deliveries.filter(condition)
        .groupBy("match_id", F.col(player_col).alias("player"))
        .agg(F.count(F.lit(1)).alias(value))
    )
    seasons = matches.select("match_id", season_year("match_date").alias("season_year"))
    totals = (
        per_match.join(seasons, "match_id", "inner")
        .groupBy("season_year", "player")
        .agg(F.sum(value).cast("long").alias(value))
    )
    ranked = number_rows(totals, [F.col(value).desc(), F.col("player").asc()], by=["season_year"])
    return ranked.select("season_year", F.col("pos").cast("int").alias("pos"), "player", value)


def boundary_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Sixes and fours per batter and season year, from one pass over the boundary balls."""
    per_match = (
        deliveries.filter(F.col("batter_runs").isin(4, 6))
        .groupBy("match_id", F.col("batter").alias("player"))
        .agg(
            count_where(F.col("batter_runs") == 6).alias("sixes"),
            count_where(F.col("batter_runs") == 4).alias("fours"),
        )
    )
    seasons = matches.select("match_id", season_year("match_date").alias("season_year"))
    return (
        per_match.join(seasons, "match_id", "inner")
        .groupBy("season_year", "player")
        .agg(F.sum("sixes").cast("long").alias("sixes"), F.sum("fours").cast("long").alias("fours"))
    )


def rank_counts(totals: DataFrame, value: str) -> DataFrame:
    """Players with a non-zero ``value``, ranked within season year by it, then by name."""
    rows = totals.filter(F.col(value) > 0).select("season_year", "player", value)
    ranked = number_rows(rows, [F.col(value).desc(), F.col("player").asc()], by=["season_year"])
    return ranked.select("season_year", F.col("pos").cast("int").alias("pos"), "player", value)


def most_sixes(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Batters ranked by sixes in each season year."""
    return rank_counts(boundary_totals(deliveries, matches), "sixes")


def most_fours(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Batters ranked by fours in each season year."""
    return rank_counts(boundary_totals(deliveries, matches), "fours")


def most_wickets(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Bowlers ranked by credited wickets in each season year."""
    return season_player_counts(deliveries, matches, "bowler", is_credited_wicket("dismissal_kind"), "wickets")


def top_innings(deliveries: DataFrame, matches: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest individual innings of each season.

    ``row_number() <= n`` lets the planner keep only each task's top ``n`` per
    season before the shuffle, so a season's rows never gather in one task.
    """
    scorecard = innings_scorecard(deliveries, matches)
    w = Window.partitionBy("season_year").orderBy(
        F.col("runs").desc(),
        F.col("balls_faced").asc(),
        F.col("match_date").asc(),
        F.col("match_id").asc(),
        F.col("innings").asc(),
        F.col("batter").asc(),
    )
    ranked = scorecard.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
    return ranked.select(
        "season_year",
        F.col("pos").cast("int").alias("pos"),
        F.col("batter").alias("player"),
        "runs",
        "balls_faced",
        "opponent",
        "match_date",
        "match_id",
        "innings",
    )


def innings_opponents(deliveries: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Per innings: the batting side, its opponent and the opponent's short code."""
    sides = deliveries.select("match_id", "innings", "batting_team").distinct()
    m = matches.select("match_id", "team1", "team2")
    rows = sides.join(m, "match_id", "inner").withColumn(
        "opponent", opponent("batting_team", "team1", "team2")
    )
    rows = with_team_code(rows, "opponent", teams, "opponent_code")
    return rows.select("match_id", "innings", "batting_team", "opponent", "opponent_code")


def batting_by_opponent(deliveries: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Each batter's record against each opponent short code (teams sharing a code merge)."""
    coded = with_team_code(innings_scorecard(deliveries, matches), "opponent", teams, "opponent_code")
    return coded.groupBy("batter", "opponent_code").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("balls_faced").cast("long").alias("balls_faced"),
        F.sum("dismissals").cast("long").alias("dismissals"),
        F.max("runs").cast("long").alias("high_score"),
    )


def head_to_head(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every batter against every bowler: balls faced, runs, fours, sixes and wickets."""
    per_match = deliveries.groupBy("match_id", "batter", "bowler").agg(
        count_where(is_ball_faced("extra_type")).alias("balls"),
        F.sum("batter_runs").cast("long").alias("runs"),
        count_where(F.col("batter_runs") == 4).alias("fours"),
        count_where(F.col("batter_runs") == 6).alias("sixes"),
        count_where(is_batter_out("player_out", "batter") & is_credited_wicket("dismissal_kind")).alias(
            "dismissals"
        ),
    )
    known = per_match.join(matches.select("match_id"), "match_id", "left_semi")
    return known.groupBy("batter", "bowler").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("balls", "runs", "fours", "sixes", "dismissals")]
    )


def player_seasons(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Per player and season year: batting runs, balls, fours, sixes and bowling wickets."""
    zero = F.lit(0).cast("long")
    batting = deliveries.groupBy("match_id", F.col("batter").alias("player")).agg(
        F.sum("batter_runs").cast("long").alias("runs"),
        count_where(is_ball_faced("extra_type")).alias("balls_faced"),
        count_where(F.col("batter_runs") == 4).alias("fours"),
        count_where(F.col("batter_runs") == 6).alias("sixes"),
        zero.alias("wickets"),
    )
    bowling = deliveries.groupBy("match_id", F.col("bowler").alias("player")).agg(
        zero.alias("runs"),
        zero.alias("balls_faced"),
        zero.alias("fours"),
        zero.alias("sixes"),
        count_where(is_credited_wicket("dismissal_kind")).alias("wickets"),
    )
    stats = ["runs", "balls_faced", "fours", "sixes", "wickets"]
    per_match = batting.unionByName(bowling).groupBy("match_id", "player").agg(
        *[F.sum(c).alias(c) for c in stats]
    )
    seasons = matches.select("match_id", season_year("match_date").alias("season_year"))
    return (
        per_match.join(seasons, "match_id", "inner")
        .groupBy("player", "season_year")
        .agg(F.count(F.lit(1)).alias("matches"), *[F.sum(c).cast("long").alias(c) for c in stats])
    )


def team_seasons(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Per batting side (exact text) and season year: matches, runs with extras,
    fours, sixes and wickets lost."""
    per_match = deliveries.groupBy("match_id", "batting_team").agg(
        F.sum("total_runs").cast("long").alias("runs"),
        count_where(F.col("batter_runs") == 4).alias("fours"),
        count_where(F.col("batter_runs") == 6).alias("sixes"),
        count_where(F.col("player_out").isNotNull()).alias("wickets_lost"),
    )
    seasons = matches.select("match_id", season_year("match_date").alias("season_year"))
    return (
        per_match.join(seasons, "match_id", "inner")
        .groupBy("batting_team", "season_year")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            *[F.sum(c).cast("long").alias(c) for c in ("runs", "fours", "sixes", "wickets_lost")],
        )
    )


def dismissal_kinds(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Dismissals per season year and kind (rows without a kind are not reported)."""
    per_match = (
        deliveries.filter(F.col("dismissal_kind").isNotNull())
        .groupBy("match_id", "dismissal_kind")
        .agg(F.count(F.lit(1)).alias("dismissals"))
    )
    seasons = matches.select("match_id", season_year("match_date").alias("season_year"))
    return (
        per_match.join(seasons, "match_id", "inner")
        .groupBy("season_year", "dismissal_kind")
        .agg(F.sum("dismissals").cast("long").alias("dismissals"))
    )


def season_years(matches: DataFrame) -> DataFrame:
    """How season labels map to calendar years: match count and date range of each pair."""
    return matches.groupBy("season", season_year("match_date").alias("season_year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def innings_runs_quantiles(deliveries: DataFrame, matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of innings runs per season year.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory per
    season stays fixed however many innings it holds; the rank error is at
    most ``n / accuracy``.
    """
    scorecard = innings_scorecard(deliveries, matches)
    q = F.percentile_approx("runs", [0.5, 0.9], accuracy)
    return (
        scorecard.groupBy("season_year")
        .agg(F.count(F.lit(1)).alias("innings"), q.alias("__q"))
        .select(
            "season_year",
            "innings",
            F.col("__q")[0].cast("long").alias("p50"),
            F.col("__q")[1].cast("long").alias("p90"),
        )
    )


def season_reports(deliveries: DataFrame, matches: DataFrame, teams: DataFrame) -> dict[str, DataFrame]:
    """The four per-season reports the project promises, keyed by report name.

    Sixes and fours share one aggregation of the ball rows, staged once in the
    shared work folder (one row per player and season) and ranked twice.
    """
    spark = deliveries.sparkSession
    staged = new_work_dir(spark, "boundary_totals")
    boundary_totals(deliveries, matches).write.parquet(staged)
    totals = spark.read.parquet(staged)
    return {
        "most_sixes": rank_counts(totals, "sixes"),
        "most_fours": rank_counts(totals, "fours"),
        "most_wickets": most_wickets(deliveries, matches),
        "fastest_centuries": fastest_centuries(deliveries, matches, teams),
    }


REPORT_VALUES = {
    "most_sixes": "sixes",
    "most_fours": "fours",
    "most_wickets": "wickets",
    "fastest_centuries": "balls_to_100",
}


def tagged_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one frame: report, season_year, pos, player, value."""
    out = None
    for name, df in reports.items():
        part = df.select(
            F.lit(name).alias("report"),
            "season_year",
            "pos",
            "player",
            F.col(REPORT_VALUES[name]).cast("long").alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    return out
