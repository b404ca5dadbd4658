"""Accounts as they were described on a given date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DESCRIPTION = ["acc_name", "acc_desc", "acc_type"]


def account_versions(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per ``acc_no`` with ``versions``, oldest first: each one's ``valid_from`` and description.

    The row in ``accounts`` has no first date.  A change holds from the UTC date of ``changed_at``;
    of several on one date, the latest does.
    """
    version = F.struct("changed_at", *DESCRIPTION)
    changes = updates.groupBy("acc_no", F.to_date("changed_at").alias("valid_from")).agg(F.max(version).alias("v"))
    changes = changes.select("acc_no", F.struct("valid_from", *[f"v.{name}" for name in DESCRIPTION]).alias("version"))
    first = accounts.select("acc_no", F.struct(F.lit(None).cast("date").alias("valid_from"), *DESCRIPTION).alias("version"))
    # Null sorts first, so the account's original row leads.
    return first.unionByName(changes).groupBy("acc_no").agg(F.sort_array(F.collect_list("version")).alias("versions"))


def as_described_on(entries: DataFrame, versions: DataFrame, date: str = "txn_date") -> DataFrame:
    """Add each entry's account description on ``date``, and ``valid_from``, since when it held.

    All four are null without an account number or date, and for dates before the account's first version.
    Accounts come with all their versions in one row, so no entry is multiplied or dropped.
    """
    known = F.filter("versions", lambda v: F.col(date).isNotNull() & (v["valid_from"].isNull() | (v["valid_from"] <= F.col(date))))
    valid = F.try_element_at(known, F.lit(-1))
    found = entries.join(versions, "acc_no", "left").withColumn("__valid", valid)
    return found.select(*entries.columns, *[F.col(f"__valid.{name}").alias(name) for name in [*DESCRIPTION, "valid_from"]])
