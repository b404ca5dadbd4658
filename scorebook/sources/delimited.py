"""Header CSV input with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_value: str = "NA",
) -> DataFrame:
    """Read header CSV.  With a schema its columns are found by their names in the
    header, in whatever order the file has them, and a missing one is an error;
    without one, types are inferred from the data, which costs an extra pass.  Empty
    fields and ``null_value`` read as NULL, as do values that are not of their type."""
    reader = spark.read.option("header", True).option("nullValue", null_value).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    texts = reader.csv(path)
    return texts.select(*[F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name) for field in schema])
