"""Approximate reports stay within their stated error on the shared tables."""

import math

from oracle import data_dir
from pyspark.sql import functions as F

from scorebook.jobs import cricket as C
from scorebook.jobs import ledger as LJ
from scorebook.sources.tables import read_table


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = target - 0.01 * n, target + 0.01 * n
    first = values.index(got) + 1
    last = n - values[::-1].index(got)
    return first <= hi and last >= lo


def test_innings_quantiles(spark):
    root = data_dir("sf0.01")
    runs = {}
    for r in C.innings_scorecard(spark, root).select("season_year", "runs").collect():
        runs.setdefault(r[0], []).append(r[1])
    for r in C.approx_innings_runs_quantiles(spark, root).collect():
        assert r.innings == len(runs[r.season_year])
        assert _rank_ok(runs[r.season_year], r.p50, 0.5) and _rank_ok(runs[r.season_year], r.p90, 0.9)
        assert r.p50 <= r.p90


def test_sale_amount_percentiles(spark):
    root = data_dir("sf0.01")
    feed = read_table(spark, root, "sales_feed").filter(F.col("trn_amount").isNotNull())
    amounts = {}
    for r in feed.select(F.date_format("arrived_at", "yyyy-MM"), "trn_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in LJ.approx_sale_amount_percentiles(spark, root).collect():
        vals = amounts[r.month]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)
        assert r.p50 <= r.p90 <= r.p99


def test_daily_distinct_codes_within_five_percent(spark):
    root = data_dir("sf0.1")
    feed = read_table(spark, root, "sales_feed")
    exact = {
        r[0]: (r[1], r[2])
        for r in feed.groupBy(F.to_date("arrived_at")).agg(F.count("*"), F.count_distinct("code")).collect()
    }
    for r in LJ.approx_daily_distinct_codes(spark, root).collect():
        rows, distinct = exact[r.arrival_date]
        assert r.rows == rows
        assert abs(r.distinct_codes - distinct) <= 0.05 * distinct
