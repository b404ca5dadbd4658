"""Physical plans: no Python in the hot path, filters reach the scan."""

import pytest
from oracle import data_dir

from scorebook.jobs import checks, cricket, ledger


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [cricket.season_batting_leaderboard, cricket.fastest_centuries, cricket.player_season_summary,
     ledger.post_ledger, ledger.posting_reconciliation, checks.unmatched_deliveries],
)
def test_no_python_udf(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_year_filter_reaches_the_scan(spark):
    df = cricket.fastest_centuries_one_year(spark, data_dir("sf0.001"), 2008)
    text = plan_text(df)
    assert "match_date" in text and "PushedFilters" in text


def test_scan_reads_only_needed_columns(spark):
    df = cricket.most_sixes(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "fielder" not in text and "non_striker" not in text
