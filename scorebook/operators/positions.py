"""Gap-free row numbers over a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and a window partitioned by a hot key moves that key's rows into one task.
:func:`number_rows` instead

1. range-partitions the rows on the ordering (a sampled, balanced split, so a
   hot group is spread over many tasks when the ordering goes beyond the group
   key), sorts each partition, and tags every row with its partition and its
   position inside the partition;
2. stages that result in the shared work folder, which fixes the numbering
   even if tasks are retried and cuts the lineage;
3. counts rows per (partition, group) -- at most one row per partition and
   group, so this table is small -- and turns the counts into offsets with a
   running sum per group ordered by partition;
4. adds the offset to each row's position.

The order should identify rows uniquely, or tie only identical rows; then the
numbers do not depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.session import new_work_dir

# Target rows per range partition of the distributed path.
ROWS_PER_RANGE = 2_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits
_PID = "__pid"
_LOCAL = "__local"
_RID = "__rid"


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    start: int = 0,
    name: str = "pos",
    partitions: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... within each ``by`` group, following ``order``.

    Ascending string columns sort nulls first; pass Column sort expressions
    (e.g. ``F.col("runs").desc()``) for anything else.  The range sampling and the
    staging write run at once.

    Give ``rows``, about how many there are, when reading ``df`` twice costs less than keeping a
    copy of it, e.g. when it makes several rows of each one it reads.
    """
    spark = df.sparkSession
    by = list(by)
    # Keep the input: the count, the range sampling and the staging write would
    # otherwise each recompute it.
    ours = rows is None and not df.is_cached
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if ours else df

    def release() -> None:
        if ours:
            source.unpersist()

    sort_exprs = [F.col(c).asc_nulls_first() for c in by] + [_sort_key(o) for o in order]
    if partitions:
        n = partitions
    else:
        # Size the ranges from the input (counted from the kept copy), never
        # below the configured shuffle width.
        rows = source.count() if rows is None else rows
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_RANGE))
    ranged = (
        source.repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_RID, F.monotonically_increasing_id())
    )
    staged_path = new_work_dir(spark, "numbering")
    try:
        ranged.write.parquet(staged_path)
    finally:
        release()
    staged = spark.read.parquet(staged_path)
    staged = staged.withColumn(_PID, F.shiftright(F.col(_RID), _LOCAL_BITS)).withColumn(
        _LOCAL, F.col(_RID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = staged.groupBy(_PID, *by).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_LOCAL).alias("__first")
    )
    w = Window.partitionBy(*[F.col(c) for c in by]).orderBy(_PID) if by else Window.orderBy(_PID)
    offsets = counts.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__n")
    renamed = {c: f"__by_{i}" for i, c in enumerate(by)}
    for c, alias in renamed.items():
        offsets = offsets.withColumnRenamed(c, alias)
    offsets = offsets.withColumnRenamed(_PID, "__opid")
    if not by:
        # One row per partition: a size bound fixed by the partition count.
        offsets = F.broadcast(offsets)
    cond = F.col(_PID) == F.col("__opid")
    for c, alias in renamed.items():
        cond = cond & F.col(c).eqNullSafe(F.col(alias))
    joined = staged.join(offsets, cond, "inner").drop("__opid", *renamed.values())
    numbered = joined.withColumn(
        name, (F.lit(start) + F.col("__offset") + F.col(_LOCAL) - F.col("__first") + F.lit(1)).cast("long")
    )
    return numbered.drop(_RID, _PID, _LOCAL, "__first", "__offset")
