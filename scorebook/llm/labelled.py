"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import staged

#: Texts taken for each label, and bytes of all texts together.
ROWS_PER_LABEL = 2000
SAMPLE_BYTES = 32_000_000


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    may_learn: Column,
    rows_per_label: int = ROWS_PER_LABEL,
    most_bytes: int = SAMPLE_BYTES,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts, their labels (0 or 1), and weights that restore how frequent each label is.

    At most ``rows_per_label`` rows of each label, chosen by a hash of their id from
    all labelled rows for which ``may_learn`` (over ``doc_id``) holds; null labels,
    ids and texts are left out.  Should these texts have more than ``most_bytes`` together,
    the longest are left out until the rest fits.
    """
    known = labels.where(F.col(label).isin(0, 1) & may_learn).select("doc_id", F.col(label).alias("label"))
    totals = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
        for value in (0, 1)
    ]
    # At most 2 * rows_per_label ids: small enough for every task.
    picked = F.broadcast(chosen[0].unionByName(chosen[1]).distinct())
    texts = docs.select("doc_id", "text", F.octet_length("text").alias("size")).where("text is not null")
    found = staged(texts.join(picked, "doc_id"))
    # One row per size: few, even if an id is repeated without end.
    running = F.sum("bytes").over(Window.orderBy("size"))
    sizes = found.groupBy("size").agg(F.sum("size").alias("bytes")).withColumn("so_far", running)
    longest = sizes.where(F.col("so_far") <= most_bytes).agg(F.coalesce(F.max("size"), F.lit(-1))).first()[0]
    rows = found.where(F.col("size") <= longest).select("doc_id", "label", "text").toArrow().sort_by("doc_id")
    values = rows["label"].to_numpy().astype(np.float32)
    weights = np.array([totals.get(0, 0), totals.get(1, 0)]) / np.maximum(np.bincount(values.astype(int), minlength=2), 1)
    weights = weights[values.astype(int)]
    return rows["text"].combine_chunks(), values, (weights / max(weights.mean(), 1e-9) if len(weights) else weights)
