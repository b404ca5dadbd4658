"""Distinct voucher codes over any period, from one stored summary per arrival day.

A summary is a sketch of fixed size that can be merged with others, so a period costs the
same however many sales it holds, and a new day leaves the others' summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^14 registers a sketch: a standard error below one percent.
REGISTER_BITS = 14


def store_daily_summaries(sales: DataFrame, path: str) -> None:
    """Write each arrival day's row count and sketch of codes to a folder of its own; only days in ``sales`` are replaced."""
    # Sketches ignore empty text, which is a code like any other.
    code = F.concat(F.lit("="), "code")
    days = sales.groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.hll_sketch_agg(code, REGISTER_BITS).alias("codes")
    )
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def distinct_codes_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Sales and estimated distinct codes of every period from one stored month to the same or a later one."""
    days = spark.read.parquet(path)
    months = days.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("sales").alias("sales"), F.hll_union_agg("codes").alias("codes")
    )
    # One row per calendar month, so the pairs are few whatever the sales.
    first, last = months.select(F.col("month").alias("from_month")), months.select(F.col("month").alias("to_month"))
    periods = first.join(last, F.col("from_month") <= F.col("to_month"))
    return (
        periods.join(months, F.col("month").between(F.col("from_month"), F.col("to_month")))
        .groupBy("from_month", "to_month")
        .agg(F.sum("sales").alias("sales"), F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("distinct_codes"))
    )
