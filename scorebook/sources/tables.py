"""Read the named tables of a data root with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook import schemas
from scorebook.functions.cricket import extra_kind


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path from which a stream reads table ``name``, be it one file or a folder of files."""
    return f"{table_path(root, name)}*"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_deliveries(spark: SparkSession, root: str, raw_extras: bool = False) -> DataFrame:
    """Ball-by-ball rows; empty and 'NA' extra_type read as NULL unless ``raw_extras``."""
    df = read_table(spark, root, "deliveries")
    if raw_extras:
        return df
    return df.withColumn("extra_type", extra_kind(F.col("extra_type")))


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """Match rows with the declared schema."""
    return read_table(spark, root, "matches")
