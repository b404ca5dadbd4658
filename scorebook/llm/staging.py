"""Cut points between the steps of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.session import shared_root


def staged(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder.

    Later steps read the files, so a lost executor costs no more than a reread.
    Spark removes the files with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def shuffle_width(df: DataFrame) -> int:
    """How many partitions the session shuffles into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
