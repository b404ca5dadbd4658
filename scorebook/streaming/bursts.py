"""Bursts of notifications: how many files arrive together, and for how long.

Two streams follow each other.  The first keeps one receipt of every event and stores it;
the second groups the stored receipts into session windows and gives a window out when the
watermark says that no further event can join it.  Only times and counts are kept as state
of the windows: a burst's files are counted from the stored receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.events import records
from scorebook.schemas import ARRIVAL_EVENTS
from scorebook.streaming.overdue import DELAY, WINDOW, close_inbox

#: An event this long after the one before it, or longer, starts a new burst.
GAP = "1 hour"
_MARKER = "closed_at timestamp"
_RECEIPT = "event_id string, event_time timestamp, files array<string>"


def first_receipts(events: DataFrame) -> DataFrame:
    """Stream of the events first received in each micro-batch, with the distinct ``files`` that they name.

    Events received more than a day late are left out.  An event is new if the running
    batch's time, which a replayed batch keeps, is the only one it has seen.
    """
    now = F.current_timestamp()
    in_time = events.where(F.col("received_at") <= F.col("event_time") + F.expr(f"interval {WINDOW}"))
    seen = in_time.withColumn("batch_time", now).groupBy("event_id").agg(
        F.min(F.struct("received_at", "event_time", "body")).alias("first"),
        F.min("batch_time").alias("earliest"),
        F.max("batch_time").alias("latest"),
    )
    keys = F.transform(records(F.col("first.body")), lambda record: record["s3"]["object"]["key"])
    files = F.array_distinct(F.array_compact(F.coalesce(keys, F.array().cast("array<string>"))))
    return seen.where((F.col("earliest") == now) & (F.col("latest") == now)).select(
        "event_id", F.col("first.event_time").alias("event_time"), files.alias("files")
    )


def bursts(receipts: DataFrame) -> DataFrame:
    """Session windows over the stream of ``event_time``: ``burst_start``, ``burst_end`` and ``events``."""
    # Windows that touch are one, so a window ends just before an event would be too late to join.
    window = F.session_window("event_time", f"{GAP} -1 microseconds")
    # Streams need a further grouping column; this one has the same value everywhere.
    everyone = F.isnull("event_time").alias("everyone")
    return (
        receipts.withWatermark("event_time", DELAY)
        .groupBy(window, everyone)
        .agg(F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"), F.count(F.lit(1)).alias("events"))
        .select("burst_start", "burst_end", "events")
    )


def with_files(closed: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add the number of distinct ``files`` that a burst's events name.

    Bursts and receipts meet by day, of which a burst may have many, but a day has no more than 24 bursts."""
    span = closed.agg(F.min("burst_start").alias("low"), F.max("burst_end").alias("high")).first()
    days = closed.select("burst_start", "burst_end", F.explode(F.sequence(F.to_date("burst_start"), F.to_date("burst_end"))).alias("day"))
    named = receipts.where(F.col("event_time").between(F.lit(span.low), F.lit(span.high))).select(
        "event_time", F.to_date("event_time").alias("on"), F.explode("files").alias("file")
    )
    inside = (F.col("day") == F.col("on")) & F.col("event_time").between(F.col("burst_start"), F.col("burst_end"))
    counts = days.join(named, inside).groupBy("burst_start").agg(F.count_distinct("file").alias("files"))
    return closed.join(counts, "burst_start", "left").select(
        "burst_start", "burst_end", "events", F.coalesce("files", F.lit(0)).cast("long").alias("files")
    )


def follow_bursts(spark: SparkSession, events_dir: str, work: str, max_files_per_trigger: int | None = None) -> None:
    """Take in all notification files that are new since the last call; ``closed_bursts`` reads what is complete.

    ``work`` holds the job's progress and results.  Files must come in the order in which
    their events were received, and clocks may differ by an hour at most.
    """
    reader = spark.readStream.schema(ARRIVAL_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    receipts = f"{work}/receipts"
    (
        first_receipts(reader.parquet(events_dir))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(f"{receipts}/batch_id={batch_id}"))
        .option("checkpointLocation", f"{work}/checkpoint/receipts")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

    def give_out(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{work}/closed/batch_id={batch_id}")
        session = df.sparkSession
        closed = session.read.parquet(f"{work}/closed/batch_id={batch_id}")
        complete = with_files(closed, session.read.schema(_RECEIPT).parquet(receipts))
        complete.write.mode("overwrite").parquet(f"{work}/bursts/batch_id={batch_id}")

    spark.createDataFrame([], _MARKER).write.mode("append").parquet(f"{work}/closing")
    end = spark.readStream.schema(_MARKER).parquet(f"{work}/closing").select(F.col("closed_at").alias("event_time"))
    # All receipts of a batch are read at once: the watermark must not pass some of them.
    stored = spark.readStream.schema(_RECEIPT).parquet(receipts).select("event_time")
    (
        bursts(stored.unionByName(end))
        .writeStream.outputMode("append")
        .foreachBatch(give_out)
        .option("checkpointLocation", f"{work}/checkpoint/bursts")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def close_bursts(spark: SparkSession, work: str) -> None:
    """Say that the input has ended: the next call of ``follow_bursts`` completes the last burst."""
    close_inbox(spark, f"{work}/closing")


def closed_bursts(spark: SparkSession, work: str) -> DataFrame:
    """Every burst given out so far."""
    schema = "burst_start timestamp, burst_end timestamp, events long, files long"
    return spark.read.schema(schema).parquet(f"{work}/bursts/*")
