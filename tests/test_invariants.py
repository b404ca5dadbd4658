"""Laws the jobs must keep on the shared tables."""

from oracle import data_dir
from pyspark.sql import functions as F

from scorebook.jobs import cricket as C
from scorebook.jobs import ledger as LJ
from scorebook.sources.tables import read_table


def test_ledger_after_posting_keeps_old_rows_and_replays_in_place(spark, workdir):
    root = data_dir("sf0.001")
    old = read_table(spark, root, "ledger")
    first = sorted(map(tuple, LJ.ledger_after_posting(spark, root, out=workdir).collect()))
    again = LJ.ledger_after_posting(spark, root, out=workdir)
    assert sorted(map(tuple, again.collect())) == first
    assert again.select("txn_id").distinct().count() == len(first)
    old_rows = sorted(map(tuple, old.collect()))
    top = max(r[0] for r in old_rows)
    assert [r for r in first if r[0] <= top] == old_rows


def test_leaderboard_runs_sum_to_delivery_runs_of_known_matches(spark):
    root = data_dir("sf0.01")
    board = C.season_batting_leaderboard(spark, root).agg(F.sum("runs")).first()[0]
    enriched = C.enriched_deliveries(spark, root).agg(F.sum("batter_runs")).first()[0]
    assert board == enriched


def test_top_n_keeps_min_n_players_per_season(spark):
    root = data_dir("sf0.01")
    board = C.season_batting_leaderboard(spark, root)
    top = C.leaderboard_top_n(spark, root, n=20)
    sizes = {r[0]: r[1] for r in board.groupBy("season_year").count().collect()}
    tops = {r[0]: r[1] for r in top.groupBy("season_year").count().collect()}
    assert tops == {k: min(20, v) for k, v in sizes.items()}
