"""Load ball and match files as their source delivers them into the tables the reports read.

The files are header CSV under the source's own column names.  Columns are found by
name, in any order and letter case, and cast to the declared types, so a file with
its columns moved gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.schemas import DELIVERIES, MATCHES
from scorebook.sources.tables import table_path

#: Headers of the source's files that differ from the names of the table's columns.
BALL_HEADERS = {
    "match_id": "ID",
    "over_no": "overs",
    "ball_no": "ballnumber",
    "batter_runs": "batsman_run",
    "batting_team": "BattingTeam",
}
MATCH_HEADERS = {"match_id": "ID", "match_date": "Date"}


class MissingColumnError(ValueError):
    """A file lacks a column that the table needs."""


def read_source_csv(
    spark: SparkSession, path: str, schema: T.StructType, headers: dict[str, str], missing: dict[str, str] | None = None
) -> DataFrame:
    """Read header CSV into the columns of ``schema``.

    ``headers`` gives a column's header where it is not the column's name.  Empty text
    is null, and so is the text that ``missing`` gives for a column; anything else comes
    through unchanged.  Quoted values may hold commas, doubled quotes and line breaks,
    for which each file is read by one task: deliver large seasons as several files.
    All files of a folder must have the same header.
    """
    texts = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .csv(path)
    )
    found = {name.lower() for name in texts.columns}
    names = {field.name: headers.get(field.name, field.name) for field in schema}
    absent = [header for header in names.values() if header.lower() not in found]
    if absent:
        raise MissingColumnError(f"{path} has no column {', '.join(absent)}")

    def value(field: T.StructField):
        text = F.nullif(F.col(f"`{names[field.name]}`"), F.lit(""))
        if field.name in (missing or {}):
            text = F.nullif(text, F.lit(missing[field.name]))
        return text.cast(field.dataType).alias(field.name)

    return texts.select(*[value(field) for field in schema])


def import_match_files(spark: SparkSession, balls: str, matches: str, out: str) -> None:
    """Store a ball file and a match file as the tables ``deliveries`` and ``matches`` under ``out``.

    Both headers are checked before anything is written, and existing tables are not
    replaced.  Reports then run over ``out``.
    """
    tables = {
        "deliveries": read_source_csv(spark, balls, DELIVERIES, BALL_HEADERS, {"extra_type": "NA"}),
        "matches": read_source_csv(spark, matches, MATCHES, MATCH_HEADERS),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(out, name))
