"""The operators applied to a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (centroids, curriculum, decontamination, licences, line_dedup, minhash, passages, quality_rules, simhash,
                         surrogates, token_alignment, weak_labels)
from adpulse.sources.tables import read_table

SURROGATE_KEY = "change-this-key"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The weak-label classifier's score and verdict for each document."""
    return weak_labels.scored(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, from which items."""
    items = F.array_join("items", ",")
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate component."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines that are the text or the notice of a known licence."""
    return licences.scan(read_table(spark, folder, "documents"), licences.known_licences(spark))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced by surrogates."""
    return surrogates.pseudonymised(read_table(spark, folder, "documents"), SURROGATE_KEY)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, lines dropped as shared, and the kept text's digest."""
    kept = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return line_dedup.dedup_lines(read_table(spark, folder, "documents")) \
        .select("row.doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and at which training
    positions, in the order of the first position."""
    placed = curriculum.with_positions(read_table(spark, folder, "documents"), keep=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions")
    return placed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def passage_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, words removed as repeated passages, and the kept
    text's digest."""
    return passages.dedup_passages(read_table(spark, folder, "documents")) \
        .select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and the verdict for each document."""
    return quality_rules.judged(read_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster, its distance to the centroid, and how far
    the cluster and all clusters scatter."""
    placed, found = centroids.clustered(read_table(spark, folder, "embeddings"))
    return centroids.with_inertia(placed, found).withColumnRenamed("id", "vec_id")


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document. The folder
    of tokenizer files defaults to the environment's ``TOKENIZER_DIR``."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.aligned(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                                   os.path.join(tokenizers, "piece_bpe_32k.model"))


def shingle_set_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate component by shared shingles; the first
    document of a component is kept."""
    return minhash.near_duplicates(read_table(spark, folder, "documents")) \
        .select("doc_id", "n_shingles", "component_id", (F.col("doc") == F.col("component")).alias("kept"))
