"""Season batting tables that are kept up to date while balls come in.

The stream keeps the balls that it has seen, so a match that is sent again, whole or in
part, adds nothing, and a running total per batter's innings.  Each micro-batch replaces
the innings that got new balls and publishes the season tables anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.cricket import extra_kind
from scorebook.plans.cricket import BATTING_STATS, INNINGS_KEYS, batting_stats, batting_table, match_attributes
from scorebook.schemas import DELIVERIES
from scorebook.sources import fs
from scorebook.sources.keyed import upsert_by_key

BALL = ["match_id", "innings", "over_no", "ball_no"]


def running_innings(balls: DataFrame) -> DataFrame:
    """Streaming totals of every batter's innings, each ball counted once."""
    once = balls.withColumn("extra_type", extra_kind(F.col("extra_type"))).dropDuplicates(BALL)
    return once.groupBy(*INNINGS_KEYS).agg(*batting_stats())


def _newest(spark: SparkSession, folder: str, below: int | None = None) -> str | None:
    """The newest complete version under ``folder``, or the newest below batch ``below``."""
    found = [int(name.split("=")[1]) for name in fs.glob_parents(spark, f"{folder}/batch_id=*/_SUCCESS")]
    found = [batch for batch in found if below is None or batch < below]
    return f"{folder}/batch_id={max(found)}" if found else None


def start_live_leaderboard(
    spark: SparkSession,
    source_dir: str,
    matches: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the ball files under ``source_dir``; ``live_leaderboard`` reads what it published.

    It must remember every ball, however long ago it came: use the RocksDB state store on a cluster.
    """
    reader = spark.readStream.schema(DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    seasons = match_attributes(matches).select("match_id", "season_year")

    def publish(changed: DataFrame, batch_id: int) -> None:
        before = _newest(spark, f"{out_dir}/innings", below=batch_id)
        changed = changed.select(*INNINGS_KEYS, *BATTING_STATS)
        every = changed if before is None else upsert_by_key(spark.read.schema(changed.schema).parquet(before), changed, INNINGS_KEYS)
        every.write.mode("overwrite").parquet(f"{out_dir}/innings/batch_id={batch_id}")
        innings = spark.read.parquet(f"{out_dir}/innings/batch_id={batch_id}")
        table = batting_table(innings.join(seasons, "match_id"))
        table.write.mode("overwrite").parquet(f"{out_dir}/table/batch_id={batch_id}")

    writer = (
        running_innings(reader.parquet(source_dir))
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def live_leaderboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """The season batting tables as last published."""
    newest = _newest(spark, f"{out_dir}/table")
    if newest is None:
        raise RuntimeError("no table has been published yet")
    return spark.read.parquet(newest)
