"""Idempotent micro-batch sinks and a runner for bounded runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id``; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, keep_batch_id: bool = False) -> DataFrame:
    """Everything written by ``write_batch`` under ``folder``."""
    df = spark.read.parquet(folder)
    return df if keep_batch_id else df.drop("batch_id")


def start_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start to process everything available now; a later run resumes from ``checkpoint``."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for queries that run side by side; if one fails, the others are stopped and can resume later."""
    try:
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
    finally:
        for query in queries:
            query.stop()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; a later run resumes from ``checkpoint``."""
    query = start_to_end(writer, checkpoint)
    finish([query])
    return query
