"""Repair of stored posting batches, on entries made up for the test."""

import datetime as dt
from decimal import Decimal

from scorebook.plans.ledger_repair import repair_store
from scorebook.schemas import LEDGER_STORE


def entry(batch, txn, sale, acc, amount="1.00"):
    return batch, txn, sale, "V1", "C", dt.date(2024, 1, 1), acc, None if amount is None else Decimal(amount), 1


def test_every_entry_once_and_again(spark, workdir):
    stored = [
        entry(1, 10, "a", 1), entry(1, 11, "a", 2, None), entry(1, 12, "a", 3),
        entry(2, 12, "b", 1),  # an id used twice
        entry(3, 20, "a", 1), entry(3, 21, "a", 2, None), entry(3, 21, "a", 2, None),  # posted again, one of them stored twice
        entry(3, 30, None, 1), entry(3, 31, None, 1), entry(4, 31, None, 1),  # without a sale id only equal ids make copies
    ]
    df = spark.createDataFrame(stored, LEDGER_STORE).repartition(3)
    found = repair_store(df, 100, f"{workdir}/first").orderBy("txn_id")
    assert [(r.txn_id, r.batch_id, r.old_txn_id, r.copies) for r in found.collect()] == [
        (101, 1, 10, 2), (102, 1, 11, 3), (103, 1, 12, 1), (104, 2, 12, 1), (105, 3, 30, 1), (106, 3, 31, 2),
    ]
    removed = spark.read.parquet(f"{workdir}/first/removed")
    assert sorted((r.batch_id, r.txn_id) for r in removed.collect()) == [(3, 20), (3, 21), (3, 21), (4, 31)]
    unusual = spark.read.parquet(f"{workdir}/first/unusual_sales").collect()
    assert [(r.source_system_txn_id, r.entries) for r in unusual] == [("b", 1)]

    entries = spark.read.schema(LEDGER_STORE).parquet(f"{workdir}/first/entries")
    repair_store(entries, 100, f"{workdir}/second")
    again = spark.read.schema(LEDGER_STORE).parquet(f"{workdir}/second/entries")
    assert sorted(again.collect(), key=str) == sorted(entries.collect(), key=str)
    assert spark.read.parquet(f"{workdir}/second/removed").isEmpty()


def test_empty_store(spark, workdir):
    assert repair_store(spark.createDataFrame([], LEDGER_STORE), 0, workdir).collect() == []
