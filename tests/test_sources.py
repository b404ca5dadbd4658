"""Readers, writers and stored tables."""

import datetime as dt
import os

import golden
import pytest
from pyspark.sql import functions as F

from scorebook import schemas
from scorebook.plans import ledger_reports as R
from scorebook.sources.delimited import read_csv
from scorebook.sources.keyed import DuplicateKeyError, KeyedTable
from scorebook.sources.sales import read_sales, write_sales


def local(path):
    return path.replace("file:", "")


def test_keyed_table_versions_and_key_check(spark, workdir):
    accounts = spark.createDataFrame(golden.ACCOUNTS, schemas.ACCOUNTS)
    table = KeyedTable(spark, workdir, schemas.ACCOUNTS_TABLE)
    assert table.write(accounts) == 0
    with pytest.raises(DuplicateKeyError):
        table.write(accounts.unionByName(accounts.limit(1)))
    update = spark.createDataFrame([(3, "gst", None, "liability"), (7, "new", "n", "asset")], schemas.ACCOUNTS)
    assert table.upsert(update) == 1
    now = {r.acc_no: tuple(r) for r in table.read().collect()}
    assert now[3] == (3, "gst", None, "liability") and 7 in now and len(now) == 7
    assert table.read(0).count() == 6


def test_merge_updates_newest_wins_and_conflicts_fail(spark):
    accounts = spark.createDataFrame(golden.ACCOUNTS, schemas.ACCOUNTS)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    updates = spark.createDataFrame(
        [(3, "gst", "old", "expense", t1), (3, "gst", "new", "expense", t2), (3, "gst", "new", "expense", t2),
         (9, "fresh", None, "asset", t1)],
        schemas.ACCOUNT_UPDATES,
    )
    merged = {r.acc_no: r.acc_desc for r in R.merge_updates(accounts, updates, "acc_no").collect()}
    assert merged[3] == "new" and merged[9] is None and len(merged) == 7
    twice = R.merge_updates(R.merge_updates(accounts, updates, "acc_no"), updates, "acc_no")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, R.merge_updates(accounts, updates, "acc_no").collect()))
    clash = updates.unionByName(spark.createDataFrame([(3, "gst", "other", "expense", t2)], schemas.ACCOUNT_UPDATES))
    with pytest.raises(R.ConflictingUpdateError):
        R.merge_updates(accounts, clash, "acc_no")


def test_csv_reads_na_and_empty_as_null_with_declared_schema(spark, workdir):
    path = local(workdir) + "/balls.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    # three made-up balls: an 'NA' marker, an empty cell and a wide
    with open(path, "w") as f:
        f.write("match_id,batter,extra_type,batter_runs\n1,A,NA,4\n1,A,,6\n1,B,wides,0\n")
    schema = "match_id long, batter string, extra_type string, batter_runs int"
    from pyspark.sql.types import _parse_datatype_string

    df = read_csv(spark, path, _parse_datatype_string(schema))
    assert [r.extra_type for r in df.collect()] == [None, None, "wides"]
    assert dict(df.dtypes)["batter_runs"] == "int"


def test_avro_and_parquet_round_trip(spark, workdir):
    _, sales, _ = golden.ledger_frames(spark)
    for fmt in ("parquet", "avro"):
        write_sales(sales, f"{workdir}/s.{fmt}", fmt)
        back = read_sales(spark, f"{workdir}/s.{fmt}", fmt)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, sales.collect()), key=str)
