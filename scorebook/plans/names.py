"""Spelling variants of teams and venues, and the spelling that reports should show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.spelling import groups, similar_pairs


def plain_name(name: Column) -> Column:
    """A name without what never tells two apart: case and extra blanks."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def name_spelling_groups(matches: DataFrame) -> DataFrame:
    """One row per kind and spelling, with the number of matches that hold it and its group's main spelling.

    Spellings of a kind belong together when they are at most two edits apart, or when one is the
    other with a comma and more after it, directly or through others.
    """
    kinds = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("spelling")) for kind, column in (("team", "team1"), ("team", "team2"), ("venue", "venue"))]
    )
    held = matches.select(F.inline(F.array_distinct(kinds))).where("spelling is not null")
    spellings = held.groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("matches")).withColumn("plain", plain_name(F.col("spelling")))
    links = None
    for kind in ("team", "venue"):
        names = spellings.where(F.col("kind") == kind).select(F.col("plain").alias("name")).distinct()
        # Everything before one of a name's commas may be its shorter form.
        commas = F.explode(F.sequence(F.lit(1), F.size(F.split("name", ",")) - 1))
        shorter = names.where("name like '%,_%'").select("name", commas.alias("n"))
        shorter = shorter.select(F.col("name").alias("b"), F.expr("substring_index(name, ',', n)").alias("a")).where("char_length(b) > char_length(a) + 1")
        pairs = similar_pairs(names).unionByName(shorter.join(names.select(F.col("name").alias("a")), "a").select("a", "b"))
        # The kinds are grouped together: a prefix keeps them apart.
        pairs = pairs.select(*[F.concat(F.lit(f"{kind} "), c).alias(c) for c in ("a", "b")])
        links = pairs if links is None else links.unionByName(pairs)
    named = spellings.withColumn("name", F.concat("kind", F.lit(" "), "plain")).join(groups(links), "name", "left")
    group = Window.partitionBy(F.coalesce("leader", "name")).orderBy(F.col("matches").desc(), "spelling")
    return named.select("kind", "spelling", "matches", F.first("spelling").over(group).alias("main_spelling"))
