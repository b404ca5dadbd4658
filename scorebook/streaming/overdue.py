"""Watch over the inbox: announced files that do not arrive, and files that arrive unannounced.

Notifications and arrived files are two streams, joined on the file's key and a bound on
the time between them.  Watermarks drop from the state what can no longer find a partner
and give it out as missing or unannounced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.plans.arrivals import arrival_records
from scorebook.schemas import ARRIVAL_EVENTS, SALES_FEED

#: Time allowed between a file's announcement and its arrival, and between a notification's event and its receipt.
WINDOW = "24 hours"
#: Rows exactly at the watermark count as late, hence a little more than the window.
DELAY = "25 hours"
_MARKER = "closed_at timestamp"


def announcements(events: DataFrame) -> DataFrame:
    """``event_time`` and ``announced`` (a file's key) of every record received in time; folders announce nothing."""
    named = arrival_records(events).where(F.col("received_at") <= F.col("event_time") + F.expr(f"interval {WINDOW}"))
    return named.where("file_key is not null and not endswith(file_key, '/')").select("event_time", F.col("file_key").alias("announced"))


def alerts(announced: DataFrame, arrived: DataFrame) -> DataFrame:
    """Match the streams (``event_time``, ``announced``) and (``arrived_at``, ``source_file``); repeats count once."""
    left = announced.withWatermark("event_time", DELAY).dropDuplicates(["event_time", "announced"])
    right = arrived.withWatermark("arrived_at", DELAY).dropDuplicates(["arrived_at", "source_file"])
    near = F.expr(
        f"announced = source_file and arrived_at >= event_time - interval {WINDOW} and arrived_at <= event_time + interval {WINDOW}"
    )
    status = F.when(F.col("arrived_at").isNull(), "missing").when(F.col("event_time").isNull(), "unannounced").otherwise("arrived")
    return left.join(right, near, "full_outer").select(
        F.coalesce("announced", "source_file").alias("file_key"), "event_time", "arrived_at", status.alias("status")
    )


def start_overdue_alerts(
    spark: SparkSession, events_dir: str, feed_dir: str, closing_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the watch over notification files and sales files; ``overdue_alerts`` reads what it gave out.

    ``closing_dir`` is a folder of its own, in which ``close_inbox`` says that nothing more will come.
    """
    if not max_files_per_trigger:
        max_files_per_trigger = 10_000

    def files(schema, path: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)

    spark.createDataFrame([], _MARKER).write.mode("append").parquet(closing_dir)
    closed = files(_MARKER, closing_dir)
    announced = announcements(files(ARRIVAL_EVENTS, events_dir)).unionByName(
        closed.select(F.col("closed_at").alias("event_time"), F.lit(None).cast("string").alias("announced"))
    )
    arrived = files(SALES_FEED, feed_dir).select("arrived_at", "source_file").unionByName(
        closed.select(F.col("closed_at").alias("arrived_at"), F.lit(None).cast("string").alias("source_file"))
    )
    return (
        alerts(announced, arrived)
        .where("file_key is not null")
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def close_inbox(spark: SparkSession, closing_dir: str) -> None:
    """Say that the input has ended: the next run gives out all that is still waiting for a partner."""
    spark.sql("select timestamp'9999-01-01' as closed_at").write.mode("append").parquet(closing_dir)


def overdue_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row that the watch has given out."""
    return spark.read.parquet(out_dir).drop("batch_id")
