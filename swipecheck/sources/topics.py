"""Message topics.

A topic is read either from Kafka or, where no broker is at hand, from a
folder of Parquet files that hold Kafka's columns (key, value, topic,
partition, offset, timestamp, timestampType).  Both give the same DataFrame
shape, batch or streaming.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipecheck.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def _distinct(topics: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(topics))


def select_topics(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Messages of the listed topics; a name listed twice does not repeat rows."""
    return messages.where(F.col("topic").isin(_distinct(topics)))


def read_topics(sources: list[DataFrame], topics: Iterable[str]) -> DataFrame:
    """Every message of ``sources`` whose topic is listed, exactly as stored."""
    union = sources[0].select(*MESSAGE_COLUMNS)
    for s in sources[1:]:
        union = union.unionByName(s.select(*MESSAGE_COLUMNS))
    return select_topics(union, topics).select("key", "value", "topic", "partition", "offset", "timestamp")


def stream_topic_files(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a file-backed topic folder from its earliest file."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    return select_topics(df, topics) if topics is not None else df


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, topics: Iterable[str], starting_offsets: str = "earliest"
) -> DataFrame:
    """Stream topics from Kafka from the earliest offset (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(_distinct(topics)))
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*MESSAGE_COLUMNS)
    )


def write_topic_files(messages: DataFrame, folder: str) -> None:
    """Append messages (key, value, topic, ...) to a file-backed topic folder."""
    messages.write.mode("append").parquet(folder)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) rows to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
