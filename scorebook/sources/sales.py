"""Arrived sales files, in Parquet or Avro."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import SALES

# The Avro source ships with Spark; its short name works only when the module
# is registered, so the implementing class name is the fallback.
AVRO_SOURCES = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _source_missing(exc: AnalysisException) -> bool:
    return "Failed to find data source" in str(exc) or "DATA_SOURCE_NOT_FOUND" in str(exc)


def _with_avro(action: Callable[[str], DataFrame | None]):
    for i, name in enumerate(AVRO_SOURCES):
        try:
            return action(name)
        except AnalysisException as exc:
            if not _source_missing(exc) or i == len(AVRO_SOURCES) - 1:
                raise
    raise AssertionError("unreachable")


def read_sales(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read one arrived sales file with the declared sales schema."""
    if file_format == "parquet":
        return spark.read.schema(SALES).parquet(path)
    if file_format == "avro":
        return _with_avro(lambda name: spark.read.format(name).schema(SALES).load(path))
    raise ValueError(f"unsupported sales file format {file_format!r}")


def write_sales(df: DataFrame, path: str, file_format: str, mode: str = "errorifexists") -> None:
    """Write sales rows as one arrived file (how files are landed in an inbox)."""
    if file_format == "parquet":
        df.write.mode(mode).parquet(path)
    elif file_format == "avro":
        _with_avro(lambda name: df.write.mode(mode).format(name).save(path))
    else:
        raise ValueError(f"unsupported sales file format {file_format!r}")
