"""Streams that join or accumulate: every row in its place, also across restarts."""

import datetime as dt
import json
import os

import pytest
from oracle import data_dir, normalized_rows, spark_rows
from test_streaming import land_chunks, publish

from scorebook.plans.cricket import season_leaderboard
from scorebook.schemas import ARRIVAL_EVENTS, SALES_FEED
from scorebook.sources.tables import read_deliveries, read_matches, read_table
from scorebook.streaming import leaderboard, overdue

DAY = dt.datetime(2024, 3, 1)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


@pytest.fixture()
def folder(workdir):
    path = workdir.replace("file:", "")
    os.makedirs(path, exist_ok=True)
    return path


def test_files_that_are_late_early_missing_or_unannounced(spark, folder):
    """Notifications and sales made up for the test, in two parts with a restart between them."""

    def event(key, event_hour, received_hour):
        body = json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]})
        return f"{key}{event_hour}", at(event_hour), at(received_hour), body

    def sale(key, hour):
        return "s", "V1", "01-Mar-24", None, None, None, key, at(hour)

    days = [
        ([event("early", 0, 1), event("late", 1, 1), event("gone", 2, 2), event("late", 1, 3), event("dir/", 2, 2), event("slow", 0, 25)],
         [sale("early", 5), sale("early", 5), sale("first", 6), sale("alone", 7)]),
        ([event("first", 29, 29), event("far", 60, 60), event("edge", 61, 61)],
         [sale("late", 24.5), sale("far", 85), sale("edge", 85), sale("slow", 25)]),
    ]
    paths = [f"{folder}/{name}" for name in ("events", "feed", "closing", "out", "checkpoint")]
    for events, sales in days:
        spark.createDataFrame(events, ARRIVAL_EVENTS).coalesce(1).write.mode("append").parquet(paths[0])
        spark.createDataFrame(sales, SALES_FEED).coalesce(1).write.mode("append").parquet(paths[1])
        overdue.start_overdue_alerts(spark, *paths).awaitTermination()
    assert overdue.overdue_alerts(spark, paths[3]).where("file_key = 'gone'").count() == 1  # given out without waiting for the end
    overdue.close_inbox(spark, paths[2])
    overdue.start_overdue_alerts(spark, *paths).awaitTermination()
    found = map(tuple, overdue.overdue_alerts(spark, paths[3]).select("file_key", "event_time", "arrived_at", "status").collect())
    assert sorted(found, key=str) == sorted([
        ("alone", None, at(7), "unannounced"), ("early", at(0), at(5), "arrived"), ("edge", at(61), at(85), "arrived"),
        ("far", at(60), None, "missing"), ("far", None, at(85), "unannounced"), ("first", at(29), at(6), "arrived"),
        ("gone", at(2), None, "missing"), ("late", at(1), at(24.5), "arrived"), ("slow", None, at(25), "unannounced"),
    ], key=str)


def test_leaderboard_equals_the_report_after_every_batch(spark, folder):
    root = data_dir("sf0.001")
    balls, matches = read_table(spark, root, "deliveries"), read_matches(spark, root)
    files = land_chunks(spark, balls, "ball_no", "ball_no", 3, f"{folder}/balls")  # innings come in parts
    files.append((files[0][0], f"{folder}/balls/again.parquet", files[-1][2] + 60))  # and one part twice
    for upto in range(1, len(files) + 1):
        publish(files[upto - 1 : upto])
        leaderboard.start_live_leaderboard(spark, f"{folder}/balls", matches, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
        so_far = spark.read.parquet(*[src for src, _, _ in files[:upto]]).select("match_id", "innings", "over_no", "ball_no").distinct()
        once = read_deliveries(spark, root).join(so_far, so_far.columns, "left_semi").dropDuplicates(so_far.columns)
        (columns, live), (_, report) = spark_rows(leaderboard.live_leaderboard(spark, f"{folder}/out")), spark_rows(season_leaderboard(once, matches))
        assert live and normalized_rows(live, columns) == normalized_rows(report, columns)
