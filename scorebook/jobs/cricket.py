"""Cricket report jobs over ``deliveries``, ``matches`` and ``teams`` under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import cricket, cricket_tables, standing
from scorebook.plans.streaks import longest_streaks
from scorebook.session import new_work_dir
from scorebook.sources.sinks import write_season_reports
from scorebook.sources.tables import read_deliveries, read_matches, read_table, stream_path
from scorebook.streaming import leaderboard


def _inputs(spark: SparkSession, root: str, raw_extras: bool = False):
    return read_deliveries(spark, root, raw_extras=raw_extras), read_matches(spark, root)


def enriched_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ball rows of known matches, raw columns unchanged, with their match attributes."""
    return cricket.enriched_deliveries(*_inputs(spark, root, raw_extras=True))


def innings_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per batter innings."""
    return cricket.innings_scorecard(*_inputs(spark, root))


def season_batting_leaderboard(spark: SparkSession, root: str, avg_basis: str = "dismissals") -> DataFrame:
    """Season batting table per player, ranked by runs within each season year."""
    return cricket.season_leaderboard(*_inputs(spark, root), avg_basis=avg_basis)


def batting_leaderboard_one_season(spark: SparkSession, root: str, label: str = "2007/08") -> DataFrame:
    """The season batting table for one season label (2007/08 by default)."""
    return cricket.season_label_leaderboard(*_inputs(spark, root), label=label)


def career_batting_totals(spark: SparkSession, root: str) -> DataFrame:
    """Batting table over all seasons, one row per player."""
    return cricket.career_table(*_inputs(spark, root))


def leaderboard_top_n(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The top ``n`` rows of each season's batting table."""
    return cricket.top_n(cricket.season_leaderboard(*_inputs(spark, root)), n)


def fastest_centuries(spark: SparkSession, root: str, min_runs: int = 100) -> DataFrame:
    """Every century of every season, ranked within its season by balls taken to reach 100."""
    d, m = _inputs(spark, root)
    return cricket.fastest_centuries(d, m, read_table(spark, root, "teams"), min_runs)


def fastest_centuries_one_year(spark: SparkSession, root: str, year: int = 2008) -> DataFrame:
    """Fastest centuries of one calendar year (2008 by default)."""
    d, m = _inputs(spark, root)
    chosen = cricket.in_calendar_year(m, year)
    return cricket.fastest_centuries(cricket.balls_of(d, chosen), chosen, read_table(spark, root, "teams"))


def fastest_fifties(spark: SparkSession, root: str) -> DataFrame:
    """Every innings that reached 50, ranked within its season by balls taken."""
    d, m = _inputs(spark, root)
    return cricket.fastest_fifties(d, m, read_table(spark, root, "teams"))


def century_innings(spark: SparkSession, root: str, min_runs: int = 100) -> DataFrame:
    """Every batter innings of at least 100 runs."""
    return cricket.century_innings(*_inputs(spark, root), min_runs=min_runs)


def batter_ball_progression(spark: SparkSession, root: str) -> DataFrame:
    """Each batter's balls in order with the running score after each."""
    return cricket.ball_progression(*_inputs(spark, root))


def most_sixes(spark: SparkSession, root: str) -> DataFrame:
    """Batters ranked by sixes in each season year."""
    return cricket.most_sixes(*_inputs(spark, root))


def most_fours(spark: SparkSession, root: str) -> DataFrame:
    """Batters ranked by fours in each season year."""
    return cricket.most_fours(*_inputs(spark, root))


def most_wickets(spark: SparkSession, root: str) -> DataFrame:
    """Bowlers ranked by credited wickets in each season year."""
    return cricket.most_wickets(*_inputs(spark, root))


def season_bowling_figures(spark: SparkSession, root: str) -> DataFrame:
    """Bowling table per season: balls, runs conceded, wickets and economy."""
    return cricket_tables.bowling_figures(*_inputs(spark, root))


def partnership_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that each batting pair added for each wicket of an innings."""
    return cricket_tables.partnerships(*_inputs(spark, root))


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """League table of every season with points and net run rate."""
    return cricket_tables.standings(*_inputs(spark, root))


def top_innings_scores(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` highest individual innings of each season."""
    return cricket.top_innings(*_inputs(spark, root), n=n)


def match_opponents(spark: SparkSession, root: str) -> DataFrame:
    """Per innings: batting side, opponent and the opponent's short code."""
    d, m = _inputs(spark, root)
    return cricket.innings_opponents(d, m, read_table(spark, root, "teams"))


def batting_vs_opponent(spark: SparkSession, root: str) -> DataFrame:
    """Each batter's record against each opponent short code."""
    d, m = _inputs(spark, root)
    return cricket.batting_by_opponent(d, m, read_table(spark, root, "teams"))


def batter_vs_bowler(spark: SparkSession, root: str) -> DataFrame:
    """Head-to-head record of every batter against every bowler."""
    return cricket.head_to_head(*_inputs(spark, root))


def player_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Batting and bowling per player and season year."""
    return cricket.player_seasons(*_inputs(spark, root))


def team_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per batting side and season year: matches, runs, fours, sixes, wickets lost."""
    return cricket.team_seasons(*_inputs(spark, root))


def dismissal_kinds_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Dismissals per season year and kind."""
    return cricket.dismissal_kinds(*_inputs(spark, root))


def season_year_map(spark: SparkSession, root: str) -> DataFrame:
    """Season labels against calendar years, with match counts and date ranges."""
    return cricket.season_years(read_matches(spark, root))


def approx_innings_runs_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of innings runs per season year."""
    return cricket.innings_runs_quantiles(*_inputs(spark, root))


def season_report_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write most sixes, most fours, most wickets and fastest centuries as header CSV,
    one folder per report and season (``<out>/<report>/year=<yyyy>``), replacing only
    the seasons present; return all their rows tagged with the report name."""
    d, m = _inputs(spark, root)
    reports = cricket.season_reports(d, m, read_table(spark, root, "teams"))
    out = out or new_work_dir(spark, "season_reports")
    for name, report in reports.items():
        write_season_reports(report, out, name)
    return cricket.tagged_reports(reports)


def live_season_leaderboard(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the leaderboard stream over the ball table; return the table published after the last ball."""
    work = work or new_work_dir(spark, "live_leaderboard")
    leaderboard.start_live_leaderboard(
        spark, stream_path(root, "deliveries"), read_matches(spark, root), f"{work}/out", f"{work}/checkpoint"
    ).awaitTermination()
    return leaderboard.live_leaderboard(spark, f"{work}/out")


def longest_fifty_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Every batter's longest run of consecutive innings of 50 or more."""
    return longest_streaks(cricket.innings_scorecard(*_inputs(spark, root)))


def partnership_standing(spark: SparkSession, root: str) -> DataFrame:
    """How high each batter stands in the network of partnerships, with partners and runs together."""
    return standing.partnership_standing(standing.partner_links(partnership_runs(spark, root)))
