"""Bursts of notifications across restarts, on events made up for the test."""

import datetime as dt
import json

from scorebook.schemas import ARRIVAL_EVENTS
from scorebook.streaming import bursts


def at(hours):
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hours)


def event(name, event_hour, received_hour, *files):
    body = json.dumps({"Records": [{"s3": {"object": {"key": key}}} for key in files]}) if files else '{"Records": ['
    return name, at(event_hour), at(received_hour), body


def test_late_events_join_bursts_and_bursts_come_once(spark, workdir):
    parts = [
        [event("a", 0, 0, "x", "y", None), event("b", 1.5, 1.5, "x"), event("b", 1.6, 1.7, "again"), event("c", 5, 5), event("d", 6, 6, "z")],
        [event("late", 0.75, 20, "x", "w"), event("too late", 3, 27.1, "v"), event("a", 0, 20, "x")],  # joins a and b
        [event("e", 60, 60, "x")],
        [event("a", 0, 23, "u"), event("f", 60.9, 61, "x")],
    ]
    first = [(at(0), at(1.5), 3, 3), (at(5), at(5), 1, 0), (at(6), at(6), 1, 1)]
    so_far = []
    for part in parts:
        spark.createDataFrame(part, ARRIVAL_EVENTS).coalesce(1).write.mode("append").parquet(f"{workdir}/events")
        bursts.follow_bursts(spark, f"{workdir}/events", f"{workdir}/work")
        so_far.append(found(spark, workdir))
    assert so_far == [[], [], first, first]
    bursts.close_bursts(spark, f"{workdir}/work")
    bursts.follow_bursts(spark, f"{workdir}/events", f"{workdir}/work")
    assert found(spark, workdir) == [*first, (at(60), at(60.9), 2, 1)]


def found(spark, workdir):
    return sorted(map(tuple, bursts.closed_bursts(spark, f"{workdir}/work").collect()))
