"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes and returns the documents table; the last adds each document's
shard and place.  ``run`` applies them in order and writes every stage's result, so
that a failed run loses one stage at most and no stage is computed twice.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import decontaminate, jaccard_join, jobs, mixing, quality, sharding
from scorebook.session import new_work_dir
from scorebook.sources.tables import table_path

#: Share of the tokens left by the filters that the mix may use.
MIX_SHARE = 0.8
#: Column that holds a row's key within a stage.
ROW_KEY = "_row_key"


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network finds more likely bad than good.

    Without labelled examples of both kinds nothing tells them apart, and all documents stay.
    """
    texts, labels, weights = jobs.quality_sample(spark, sf_dir)
    if len(set(labels.tolist())) < 2:
        warnings.warn("no labelled examples of both good and bad text: the quality filter keeps all documents")
        return docs
    scored = quality.score_quality(docs, quality.train(texts, labels, weights))
    return scored.where("score >= 0.5").select("doc.*")


def _with_key(docs: DataFrame) -> DataFrame:
    """Add a key that tells rows apart by id and text, since ids may be missing or used twice."""
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest key.

    Ids may be missing or repeated; of rows with the same id and text one stays.
    """
    keyed = _with_key(docs)
    groups = jaccard_join.near_duplicates(keyed, ROW_KEY)
    kept = groups.select(F.col("component_id").alias("kept_key")).distinct()
    return keyed.join(kept, F.col(ROW_KEY) == F.col("kept_key"), "left_semi").dropDuplicates([ROW_KEY]).drop(ROW_KEY)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    marked = decontaminate.benchmark_overlap(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return marked.where(~decontaminate.is_contaminated()).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains and languages near their target weights; no document is repeated."""
    return mixing.mix(_with_key(docs), jobs.source_tree(), MIX_SHARE, jobs.mix_weights(), id_column=ROW_KEY).select("doc.*").drop(ROW_KEY)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, replacing columns of that name."""
    placed = sharding.shard_by_bytes(docs.drop("shard", "slot"), jobs.SHARDS)
    return placed.select("doc.*", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded training documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
