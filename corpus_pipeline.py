"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes the session, the documents that the stage before kept, and the folder of stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipecheck.llm import jobs
from swipecheck.llm.decontaminate import drop_contaminated
from swipecheck.llm.line_templates import drop_recurring_lines
from swipecheck.llm.simhash_dedup import drop_near_duplicates
from swipecheck.llm.toxicity import drop_toxic
from swipecheck.session import dropping_intermediates, scratch_path
from swipecheck.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return drop_toxic(docs, jobs.toxicity_scorer(docs, read_table(spark, sf_dir, "labels")), jobs.TOXIC_FROM)


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur from earlier documents."""
    return drop_recurring_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' token pieces in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        kept = scratch_path(spark, f"corpus-{name}")
        with dropping_intermediates(spark):
            stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
