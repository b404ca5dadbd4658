"""Small column rules and session helpers."""

from pyspark.sql import functions as F

from scorebook.functions.cricket import extra_kind, is_ball_faced, is_not_wide, opponent
from scorebook.functions.dates import utc_date, utc_month
from scorebook.session import new_work_dir, shared_root


def test_ball_rules_read_markers_as_ordinary(spark):
    df = spark.createDataFrame([(None,), ("",), ("NA",), ("wides",), ("penalty",), ("noballs",)], "e string")
    got = [tuple(r) for r in df.select(extra_kind("e"), is_ball_faced("e"), is_not_wide("e")).collect()]
    assert got == [
        (None, True, True), (None, True, True), (None, True, True),
        ("wides", False, False), ("penalty", False, True), ("noballs", True, True),
    ]


def test_opponent_compares_exact_text(spark):
    # the second team name carries a stray trailing space, as typed by a source
    df = spark.createDataFrame([("A", "A", "B"), ("B", "A", "B"), ("B ", "A", "B")], "bat string, t1 string, t2 string")
    assert [r[0] for r in df.select(opponent("bat", "t1", "t2")).collect()] == ["B", "A", "A"]


def test_utc_calendar_fields_ignore_the_session_time_zone(spark):
    # 2024-01-31 23:30 UTC, already 1 February in Tokyo
    instant = spark.range(1).select(F.timestamp_seconds(F.lit(1706743800)).alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = instant.select(utc_date("ts").alias("d"), utc_month("ts").alias("m"), F.to_date("ts").alias("local")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (str(row.d), row.m, str(row.local)) == ("2024-01-31", "2024-01", "2024-02-01")



def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
