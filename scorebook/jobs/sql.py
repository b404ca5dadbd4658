"""Ad hoc SQL over the ball and match tables, and the SQL statements of the jobs' results.

Each job with a statement of its result in plain SQL keeps it beside its code
as ``<job name>.sql``; :func:`result_sql` returns that text.  The statements
use only standard SQL plus common functions, and serve as an independent check
of the DataFrame jobs.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.views import run_sql
from scorebook.sources.tables import read_deliveries, read_matches


def result_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result over tables named as in the data folder."""
    return resources.files("scorebook.jobs").joinpath(f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of the jobs that have an SQL statement of their result."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files("scorebook.jobs").iterdir() if p.name.endswith(".sql")
    )


def ad_hoc_sql_over_views(spark: SparkSession, root: str, text: str | None = None) -> DataFrame:
    """Register ``deliveries`` and ``matches`` (raw, declared schemas) as views and
    run ``text`` over them; the default counts deliveries and runs per season label."""
    return run_sql(
        spark,
        text or result_sql("ad_hoc_sql_over_views"),
        deliveries=read_deliveries(spark, root, raw_extras=True),
        matches=read_matches(spark, root),
    )
