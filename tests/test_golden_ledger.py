"""Posting rules on a hand-built sales batch."""

from decimal import Decimal

import golden
import pytest
from pyspark.sql import functions as F


def test_rounded_ratio_rounds_half_up_exactly(spark):
    from scorebook.functions.ratios import rounded_ratio

    pairs = [(201, 200, 1, 1.01), (1, 3, 1, 0.33), (2, 3, 1, 0.67), (1, 8, 1, 0.13), (0, 5, 1, 0.0),
             (5, 0, 1, None), (106, 19, 100, 557.89), (1, 200, 1, 0.01), (1, 201, 1, 0.0)]
    df = spark.range(1)
    got = list(df.select(
        *[rounded_ratio(F.lit(n), F.lit(d), s).alias(f"r{i}") for i, (n, d, s, _) in enumerate(pairs)]
    ).first())
    assert got == [want for _, _, _, want in pairs]
