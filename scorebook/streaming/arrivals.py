"""Streaming jobs over storage notifications.

* :func:`start_new_file_arrivals` emits each arrived file once, however often
  its notification is redelivered.  The files seen so far are the groups of a
  streaming aggregation, kept in its checkpointed state.
* :func:`start_hourly_arrivals` counts notifications and file records per
  UTC hour of event time.  There is no watermark: a notification counts in its
  hour however late it arrives, so the dedup and window state are kept for
  the life of the stream (use the RocksDB state store on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.events import records
from scorebook.plans.arrivals import arrival_records
from scorebook.schemas import ARRIVAL_EVENTS


def _events_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(ARRIVAL_EVENTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def first_sightings(events: DataFrame) -> DataFrame:
    """Stream of the files first named in each micro-batch: per (bucket, file_key) the
    earliest received row naming it (smallest event_id on ties).

    A group is new when the running batch's time, which a replayed batch keeps, is the
    only one it has seen.  That holds whatever the clocks of the machines say on which
    the stream ran before.
    """
    named = arrival_records(events).withColumn("batch_time", F.current_timestamp())
    files = named.groupBy("bucket", "file_key").agg(
        F.min(F.struct("received_at", "event_id", "event_time")).alias("first"),
        F.min("batch_time").alias("earliest"),
        F.max("batch_time").alias("latest"),
    )
    now = F.current_timestamp()
    return files.filter((F.col("earliest") == now) & (F.col("latest") == now)).select(
        "bucket",
        "file_key",
        F.col("first.received_at").alias("first_received_at"),
        F.col("first.event_id").alias("first_event_id"),
        F.col("first.event_time").alias("first_event_time"),
    )


def start_new_file_arrivals(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the new-file stream over the notification files under ``source_dir``."""
    files = first_sightings(_events_stream(spark, source_dir, max_files_per_trigger))
    return (
        files.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def new_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file the new-file stream has emitted."""
    return spark.read.parquet(out_dir).drop("batch_id")


def hourly_counts(events: DataFrame) -> DataFrame:
    """The streaming aggregation: distinct events and their records per UTC hour.

    Every event counts however late, so the state grows with the notifications seen.
    """
    once = events.dropDuplicates(["event_id"])
    with_records = once.withColumn("__n", F.coalesce(F.size(records("body")), F.lit(0)))
    with_records = with_records.withColumn("__n", F.when(F.col("__n") < 0, 0).otherwise(F.col("__n")))
    return with_records.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("__n").cast("long").alias("records")
    )


def start_hourly_arrivals(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the hourly notification monitor."""
    counts = hourly_counts(_events_stream(spark, source_dir, max_files_per_trigger))

    def write(df: DataFrame, batch_id: int) -> None:
        df.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "events",
            "records",
        ).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per hour: the latest update written for each window."""
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy("window_start").agg(
        F.max(F.struct("batch_id", "window_end", "events", "records")).alias("__v")
    )
    return latest.select(
        "window_start",
        F.col("__v.window_end").alias("window_end"),
        F.col("__v.events").alias("events"),
        F.col("__v.records").alias("records"),
    )
