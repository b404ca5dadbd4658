"""Data-check jobs over the raw cricket tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import checks, cricket_tables, names
from scorebook.sources.tables import read_deliveries, read_matches, read_table


def unmatched_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Balls whose match is missing from the match table, per match id."""
    return checks.unmatched_deliveries(read_deliveries(spark, root, raw_extras=True), read_matches(spark, root))


def duplicate_ball_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ball positions that occur more than once."""
    return checks.duplicate_ball_rows(read_deliveries(spark, root, raw_extras=True))


def non_striker_dismissals(spark: SparkSession, root: str) -> DataFrame:
    """Dismissals of the non-striker."""
    return checks.non_striker_dismissals(read_deliveries(spark, root, raw_extras=True))


def extra_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw extra_type values with counts and how reports read them."""
    return checks.extra_type_profile(read_deliveries(spark, root, raw_extras=True))


def unmapped_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Team names without a short code."""
    return checks.unmapped_team_names(read_matches(spark, root), read_table(spark, root, "teams"))


def match_result_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the balls of each match bear out its recorded winner and margin."""
    return cricket_tables.result_check(read_deliveries(spark, root), read_matches(spark, root))


def name_spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants of teams and venues, and the main spelling of each."""
    return names.name_spelling_groups(read_matches(spark, root))
