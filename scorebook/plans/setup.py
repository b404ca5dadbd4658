"""Creating the keyed reference tables of a ledger store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.schemas import (
    ACCOUNTS,
    ACCOUNTS_TABLE,
    LEDGER_TABLE,
    SEED_ACCOUNTS,
    SEED_SOURCE_SYSTEMS,
    SOURCE_SYSTEMS,
    SOURCE_SYSTEMS_TABLE,
)
from scorebook.sources.keyed import KeyedTable


def default_seeds(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The starting accounts and source systems of a new ledger."""
    return (
        spark.createDataFrame(list(SEED_ACCOUNTS), ACCOUNTS),
        spark.createDataFrame(list(SEED_SOURCE_SYSTEMS), SOURCE_SYSTEMS),
    )


def seed_reference_tables(
    spark: SparkSession, store: str, accounts: DataFrame, source_systems: DataFrame
) -> DataFrame:
    """Create the keyed accounts, source-system and (empty) ledger tables under
    ``store`` and load the seeds.  A seed whose key is already stored replaces
    the stored row whole, so running the job again leaves the same tables.
    Returns one row per table: table_name, key_column and the rows stored."""
    seeds = {ACCOUNTS_TABLE.name: accounts, SOURCE_SYSTEMS_TABLE.name: source_systems, LEDGER_TABLE.name: None}
    result = None
    for spec in (ACCOUNTS_TABLE, SOURCE_SYSTEMS_TABLE, LEDGER_TABLE):
        table = KeyedTable(spark, store, spec)
        rows = seeds[spec.name]
        version = table.upsert(rows) if rows is not None else table.write(table.read())
        part = table.read(version).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.name).alias("table_name"), F.lit(spec.key).alias("key_column"), "rows"
        )
        result = part if result is None else result.unionByName(part)
    return result
