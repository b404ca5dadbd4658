"""Streaming jobs: restarts resume where they stopped, replays rewrite the same rows."""

import glob
import os
import shutil

import golden
import pytest
from oracle import data_dir
from pyspark.sql import functions as F
from scorebook.schemas import ARRIVAL_EVENTS
from scorebook.streaming import arrivals as S


def land_chunks(spark, df, order_col, key_col, chunks, dest, stamp0=1_700_000_000):
    """Write ``df`` as ``chunks`` files in ``dest``, split on ``key_col`` in ``order_col`` order;
    file times increase so a file stream takes them in that order."""
    keys = [r[0] for r in df.groupBy(key_col).agg(F.min(order_col).alias("o")).orderBy("o", key_col).collect()]
    size = -(-len(keys) // chunks)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(chunks):
        part = keys[i * size : (i + 1) * size]
        if not part:
            continue
        tmp = f"{dest}_tmp/{i}"
        df.filter(F.col(key_col).isin(part)).coalesce(1).write.parquet(tmp)
        src = glob.glob(f"{tmp}/part-*.parquet")[0]
        target = f"{dest}/chunk_{i:03d}.parquet"
        paths.append((src, target, stamp0 + 60 * i))
    return paths


def publish(paths):
    for src, target, stamp in paths:
        shutil.copyfile(src, target)
        os.utime(target, (stamp, stamp))


@pytest.fixture()
def local_work(workdir):
    path = workdir.replace("file:", "")
    os.makedirs(path, exist_ok=True)
    return path


def test_a_clock_set_back_repeats_no_file(spark, local_work, monkeypatch):
    root = data_dir("sf0.001")
    events = spark.read.schema(ARRIVAL_EVENTS).parquet(f"{root}/arrival_events.parquet")
    files = land_chunks(spark, events.unionByName(events), "received_at", "event_id", 1, f"{local_work}/events")
    later = [(src, f"{local_work}/events/again.parquet", stamp + 60) for src, _, stamp in files]
    now, counts = F.current_timestamp, []
    for published, behind in ((files, 0), (later, 600)):
        publish(published)
        with monkeypatch.context() as clock:
            clock.setattr(S.F, "current_timestamp", lambda: now() - F.expr(f"interval {behind} seconds"))
            S.start_new_file_arrivals(spark, f"{local_work}/events", f"{local_work}/out", f"{local_work}/ckpt").awaitTermination()
        counts.append(S.new_files(spark, f"{local_work}/out").count())
    assert counts[0] == counts[1] > 0
