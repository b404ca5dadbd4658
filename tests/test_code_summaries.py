"""Distinct codes from stored summaries stay within five percent of the exact counts."""

from oracle import data_dir, duckdb_result
from pyspark.sql import functions as F

from scorebook.plans.code_summaries import distinct_codes_by_period, store_daily_summaries
from scorebook.sources.tables import read_table

EXACT = """
WITH s AS (SELECT strftime(arrived_at, '%Y-%m') AS month, code FROM sales_feed),
m AS (SELECT DISTINCT month FROM s)
SELECT a.month AS from_month, b.month AS to_month, count(*) AS sales, count(DISTINCT code) AS codes
FROM m a JOIN m b ON a.month <= b.month JOIN s ON s.month BETWEEN a.month AND b.month GROUP BY ALL
"""


def test_every_period_is_close_and_days_are_added_one_by_one(spark, workdir):
    root = data_dir("odd")
    feed = read_table(spark, root, "sales_feed")
    late = F.col("arrived_at") >= "2025-01-01"
    for part in (feed.where(~late), feed.where(late), feed.where(late)):
        store_daily_summaries(part, workdir)
    found = {(row.from_month, row.to_month): row for row in distinct_codes_by_period(spark, workdir).collect()}
    exact = duckdb_result(root, EXACT)[1]
    assert len(found) == len(exact) > 100
    for row in exact:
        period = found[row["from_month"], row["to_month"]]
        assert period.sales == row["sales"] and abs(period.distinct_codes - row["codes"]) <= 0.05 * row["codes"]


def test_empty_and_missing_codes(spark, workdir):
    feed = spark.sql("select * from values ('', timestamp'2024-01-05'), (null, timestamp'2024-01-06'), (null, timestamp'2024-02-01') t(code, arrived_at)")
    store_daily_summaries(feed, workdir)
    found = sorted(map(tuple, distinct_codes_by_period(spark, workdir).collect()))
    assert found == [("2024-01", "2024-01", 2, 1), ("2024-01", "2024-02", 3, 1), ("2024-02", "2024-02", 1, 0)]
