"""Set operations over whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rejected_rows(rows: DataFrame, kept: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows of ``rows`` that are not in ``kept``, comparing whole rows with NULLs equal.

    ``distinct=True`` is set difference (each remaining row once, so repeated
    rows merge); ``distinct=False`` is multiset difference (``EXCEPT ALL``),
    which keeps every repeat not matched by a row of ``kept``.
    """
    kept = kept.select(*rows.columns)
    return rows.subtract(kept) if distinct else rows.exceptAll(kept)
