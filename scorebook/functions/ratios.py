"""Exact rounded ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half up to two places, as a double.

    Works on non-negative integer counts in integer arithmetic, so the result
    never depends on binary floating point: ``(200*s*n + d) div (2*d) / 100``.
    A zero or NULL denominator gives NULL.
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    a = n * F.lit(200 * scale) + d
    b = d * F.lit(2)
    # a - (a mod b) is an exact multiple of b, so the division below is exact.
    hundredths = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d != 0, hundredths.cast("double") / F.lit(100.0))
