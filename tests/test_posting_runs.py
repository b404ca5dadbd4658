"""Posting runs that set rows aside or fail keep every row somewhere."""

import datetime as dt

import golden
from oracle import data_dir

from scorebook.jobs import ledger as jobs
from scorebook.sources.tables import read_table

AT = dt.datetime(2024, 1, 1)


def test_rejects_and_entries_of_the_whole_feed_add_up(spark, workdir):
    root = data_dir("sf0.001")
    entries = jobs.post_ledger(spark, root, f"{workdir}/rejects").count()
    rejects = spark.read.option("header", True).csv(f"{workdir}/rejects")
    assert rejects.where("reject_reason is null").isEmpty()
    assert entries == 3 * (read_table(spark, root, "sales_feed").count() - rejects.count())
