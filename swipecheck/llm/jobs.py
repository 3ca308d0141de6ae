"""Corpus jobs over a folder of stored tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipecheck.llm import (
    decontaminate,
    hash_shards,
    line_quality,
    line_templates,
    merkle_manifest,
    packing,
    pairwise_quality,
    secret_links,
    simhash_dedup,
    token_counts,
    toxicity,
    whitening,
)
from swipecheck.sources.tables import read_table

TOXIC_FROM = 0.3


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def fold(folds: int) -> Column:
    """A fixed fold per ``doc_id``, for holding labels out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(documents(spark, base_dir))


def recurring_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines whose template an earlier document has."""
    return line_templates.drop_recurring_lines(documents(spark, base_dir))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in every document, with their positions."""
    return secret_links.find_secrets(documents(spark, base_dir))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and which."""
    keyed = decontaminate.with_text_key(documents(spark, base_dir))
    # Equal rows share a key: one finding serves them all.
    found = decontaminate.contaminated(keyed, read_table(spark, base_dir, "benchmark")).distinct()
    ids = keyed.select("key", "row.doc_id").join(found.select("key").distinct(), "key", "left_semi")
    return ids.join(found, "key").select("doc_id", "item_id", "similarity", "word")


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityScorer:
    return toxicity.train_scorer(docs, labels, fold(4) != 2)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out quarter of the labels."""
    docs = documents(spark, base_dir)
    scored = toxicity.score_toxicity(docs, toxicity_scorer(docs, read_table(spark, base_dir, "labels")))
    return _predicted(scored, fold(4) == 2, TOXIC_FROM)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth of the labels."""
    scored = pairwise_quality.score_quality(documents(spark, base_dir), read_table(spark, base_dir, "labels"), fold(5) != 0)
    return _predicted(scored, fold(5) == 0, pairwise_quality.CUT)


def _predicted(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and line counts of every document and whether it passes the quality rules."""
    return line_quality.apply_quality_rules(documents(spark, base_dir), read_table(spark, base_dir, "labels"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` with their places in training sequences; the ids are reduced to a checksum."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return pack_documents(documents(spark, base_dir))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every document, with shards of at most 64 MiB of text."""
    return hash_shards.shard_documents(documents(spark, base_dir))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token count of every document and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest and proof of every document, and whether the manifest notices that half of them lost their line breaks."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest.manifest(read_table(spark, base_dir, "documents"), found)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the four leading principal components, scaled to unit variance."""
    whitened = whitening.whiten(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))
