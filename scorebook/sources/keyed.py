"""Keyed tables: Parquet tables with a fixed schema and one declared key column.

Each write produces a new numbered version folder; readers always see the
highest complete version, and older versions stay readable until removed.  A
version is never overwritten in place, so a job may read the current version
while writing the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.schemas import KeyedTableSpec
from scorebook.sources import fs

_VERSION_PREFIX = "version="


class DuplicateKeyError(ValueError):
    """Raised when rows to be stored share a key value."""


def duplicate_keys(df: DataFrame, key: str, sample: int = 5) -> list:
    """Up to ``sample`` key values held by more than one row (aggregated, not collected whole)."""
    dupes = df.groupBy(key).count().filter(F.col("count") > 1).select(key).limit(sample)
    return [r[0] for r in dupes.collect()]


class KeyedTable:
    """One keyed table stored as numbered version folders under ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, spec: KeyedTableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"

    def versions(self, complete_only: bool = True) -> list[int]:
        """Stored version numbers; with ``complete_only``, only fully written ones."""
        if complete_only:
            names = fs.glob_parents(self.spark, f"{self.path}/{_VERSION_PREFIX}*/_SUCCESS")
        else:
            names = fs.child_dirs(self.spark, self.path)
        return sorted(int(n[len(_VERSION_PREFIX) :]) for n in names if n.startswith(_VERSION_PREFIX))

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The stored rows of ``version`` (default: the newest); empty if none exist."""
        if version is None:
            versions = self.versions()
            if not versions:
                return self.spark.createDataFrame([], self.spec.schema)
            version = versions[-1]
        return self.spark.read.schema(self.spec.schema).parquet(self.version_path(version))

    def write(self, df: DataFrame) -> int:
        """Store ``df`` as the next version after checking its keys are unique."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.spec.schema.fields])
        dupes = duplicate_keys(rows, self.spec.key)
        if dupes:
            raise DuplicateKeyError(f"{self.spec.name}: key {self.spec.key} repeats for {dupes}")
        # Skip past folders of interrupted writes too; readers ignore them.
        versions = self.versions(complete_only=False)
        version = versions[-1] + 1 if versions else 0
        rows.write.mode("errorifexists").parquet(self.version_path(version))
        return version

    def upsert(self, updates: DataFrame) -> int:
        """Put whole rows by key: an update replaces the stored row with its key,
        new keys are added.  Repeated keys within ``updates`` are an error."""
        return self.write(upsert_by_key(self.read(), updates, self.spec.key))


def upsert_by_key(current: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not updated, plus every update row."""
    cols = current.columns
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*cols))
