"""Rebuild a clean ledger from stored posting batches: every entry once, ids without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.positions import number_rows
from scorebook.schemas import LEDGER_COLUMNS

_CONTENT = [name for name in LEDGER_COLUMNS if name != "txn_id"]
ENTRIES_PER_SALE = 3


def merge_copies(stored: DataFrame) -> DataFrame:
    """The first copy of each entry by ``batch_id``, then ``txn_id``, and how many ``copies`` the batches hold.

    Copies agree in everything but these two.  Entries without a sale id or an account could
    agree by chance; they are copies only if their ids are equal, too.
    """
    vague = F.col("source_system_txn_id").isNull() | F.col("acc_no").isNull()
    groups = stored.groupBy(*_CONTENT, F.when(vague, F.col("txn_id")).alias("own_id"))
    merged = groups.agg(F.min(F.struct("batch_id", "txn_id")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return merged.select("first.batch_id", "first.txn_id", *_CONTENT, "copies")


def unusual_sales(entries: DataFrame) -> DataFrame:
    """Sales left with fewer or more than three entries; entries without a sale id belong to none."""
    sales = entries.where("source_system_txn_id is not null").groupBy("source_system_id", "source_system_txn_id")
    return sales.agg(F.count(F.lit(1)).alias("entries")).where(F.col("entries") != ENTRIES_PER_SALE)


def repair_store(stored: DataFrame, start: int, out: str) -> DataFrame:
    """Write a repaired version of the batches ``stored`` under the new folder ``out``; returns its entries.

    New ids follow ``start`` in the order of the old ones.  ``<out>/entries`` has the columns
    of ``stored`` and can itself be repaired, which changes nothing; ``<out>/removed`` has
    the copies taken out, as they were stored, and ``<out>/unusual_sales`` the sales to look at.
    What is returned also has each entry's ``old_txn_id`` and number of ``copies``.
    """
    spark = stored.sparkSession
    kept = merge_copies(stored).withColumnRenamed("txn_id", "old_txn_id")
    numbered = number_rows(kept, ["batch_id", "old_txn_id", *_CONTENT], start=start, name="txn_id")
    numbered.select("batch_id", *LEDGER_COLUMNS, "old_txn_id", "copies").write.parquet(f"{out}/numbered")
    entries = spark.read.parquet(f"{out}/numbered")
    columns = ["batch_id", *LEDGER_COLUMNS]
    entries.select(*columns).write.parquet(f"{out}/entries")
    as_stored = entries.select("batch_id", F.col("old_txn_id").alias("txn_id"), *_CONTENT)
    stored.select(*as_stored.columns).exceptAll(as_stored).select(*columns).write.parquet(f"{out}/removed")
    unusual_sales(entries).write.parquet(f"{out}/unusual_sales")
    return entries.select(*LEDGER_COLUMNS, "batch_id", "old_txn_id", "copies")
