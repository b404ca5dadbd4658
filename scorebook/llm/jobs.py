"""Ready-to-run jobs over the ``documents``, ``labels`` and ``benchmark`` tables of a data folder."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import decontaminate, exact_dedup, jaccard_join, mixing, ngram_model, packing, quality, repeated_text, sharding, token_files, toxicity
from scorebook.llm.labelled import labelled_sample
from scorebook.session import new_work_dir
from scorebook.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z, and which of each group stays."""
    return exact_dedup.duplicate_groups(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and whether that makes it contaminated."""
    found = decontaminate.benchmark_overlap(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
        "spans",
    )


def token_table(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each document's token ids stand in the corpus, read back from the ORC files they were written to.

    ``tokenizer_folder`` holds ``word_bpe_49k.json``; the environment variable
    ``TOKENIZER_DIR`` names it by default.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(
        _table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"), path, end_id=2
    )
    return token_files.token_positions(token_files.read_tokens(spark, path))


def packed_sequences(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Sequences of 1024 token ids, each filled with documents that share rare words.

    ``tokenizer_folder`` holds ``byte_bpe_50k.json``; see ``token_table``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = packing.pack_documents(_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), end_id=0)
    size = F.octet_length("ids").cast("long") / 4
    return pieces.select(
        "doc_id", "start", size.cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


#: The documents table names no domains: its sources are grouped into so many by a hash of their name.
DOMAINS = 4
SHARDS = 40
#: Labelled texts of each kind that the toxicity model learns from; rare words need many.
TOXICITY_ROWS = 4000


def source_tree() -> dict[str, Column]:
    """Levels of the mixing tree over ``documents``: domain, language, source."""
    domain = F.concat(F.lit("domain "), F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(DOMAINS)))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mix_weights() -> dict[tuple[str, ...], float]:
    """Target weights in that tree: domains get 4, 3, 2 and 1 parts, English three times as much as another language."""
    domains = {(f"domain {k}",): float(DOMAINS - k) for k in range(DOMAINS)}
    return domains | {(*path, "en"): 3.0 for path in domains}


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Half the corpus' tokens, shared out by weight among domains and their languages, and equally among sources."""
    docs = _table(spark, root, "documents")
    rows = docs.select("doc_id", "lang", "source", F.ceil(F.octet_length("text") / 4).alias("tokens"))
    mixed = mixing.mix(rows, source_tree(), 0.5, mix_weights(), tokens=F.coalesce("tokens", F.lit(0)), max_epochs=2)
    return mixed.select(
        "doc.doc_id", F.col("node")[0].alias("domain"), "doc.lang", "doc.source", "epoch", "tokens"
    )


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly the same bytes, and each document's place in its shard."""
    docs = _table(spark, root, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.shard_by_bytes(rows, SHARDS, key=F.xxhash64("doc_id", "text_crc32"), size=F.col("size"))
    return placed.select(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _id_remainder(of: int) -> Column:
    """Remainder of the id's checksum, which decides whether a document's label may be learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of))


def quality_sample(spark: SparkSession, root: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The bounded sample of labelled documents that the quality network is fitted to."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return labelled_sample(docs, labels, "quality", _id_remainder(3) != 1)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good text; a third of all documents never lends its labels to the training."""
    docs = _table(spark, root, "documents")
    scored = quality.score_quality(docs, quality.train(*quality_sample(spark, root)), keep=["doc_id"])
    return _predictions(scored.select("doc.doc_id", "score"), _id_remainder(3) == 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic and where; a fifth never lends its labels to the training."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.train(*labelled_sample(docs, labels, "toxic", _id_remainder(5) != 0, TOXICITY_ROWS))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return _predictions(scored.select("doc.doc_id", "score", "sentences"), _id_remainder(5) == 0, "sentences")


def _predictions(scored: DataFrame, held_out: Column, *more: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), *more)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles, directly or through others."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more that an earlier one has."""
    return repeated_text.remove_repeats(_table(spark, root, "documents")).drop("removed")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How usual each document's runs of up to three words are in the rest of the corpus."""
    return ngram_model.score_documents(_table(spark, root, "documents"))
