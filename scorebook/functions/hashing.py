"""Derived codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def voucher_hash(ref_id: Column | str) -> Column:
    """First ten hex digits, upper-case, of the MD5 of the id's UTF-8 bytes ('T1' -> 'CE499DEA30')."""
    c = F.col(ref_id) if isinstance(ref_id, str) else ref_id
    return F.upper(F.substring(F.md5(c), 1, 10))
