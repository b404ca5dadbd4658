"""Run SQL text over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(**frames: DataFrame) -> list[str]:
    """Register each frame as a session temp view under its keyword name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def run_sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Register ``frames`` as views and run ``text`` over them."""
    register_views(**frames)
    return spark.sql(text)
