"""Run a function of the texts over a table and keep the table's own columns apart from the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def annotate(
    docs: DataFrame,
    text_column: str,
    results: str,
    function: Callable[[pa.Array], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (its columns, or those in ``keep``) and the columns of ``results``.

    ``function`` gets the texts of one Arrow batch and returns one array per result
    column.  The table's columns stay inside ``doc``, so none of their names can
    clash with a result.
    """
    packed = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in keep or docs.columns]).alias("doc"),
        F.col(text_column).alias("text"),
    )
    added = T.StructType.fromDDL(results)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc"], *function(batch["text"])], ["doc", *added.names])

    return packed.mapInArrow(run, T.StructType([packed.schema["doc"], *added.fields]))
