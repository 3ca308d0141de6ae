"""Shards of bounded size by extendible hashing.

Rows are placed by the leading bits of a hash.  A directory records how many bits each shard needs: only shards over
the byte limit are split on another bit, so their sizes follow the data and rows never move between other shards.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipecheck.session import materialize

_LAST_BIT = 60


def _prefix(hash_: Column | str, bits: Column | int) -> Column:
    """The first ``bits`` bits of a hash as text of 0s and 1s."""
    return F.substring(F.lpad(F.conv(F.hex(hash_), 16, 2), 64, "0"), F.lit(1), bits if isinstance(bits, Column) else F.lit(bits))


def _directory(cells: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """For each cell of ``high`` bits the shortest prefix over ``low`` bits whose rows fit; ``shard`` is null if none does."""
    levels = cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("bits"))
    sized = levels.groupBy(F.substring("cell", F.lit(1), F.col("bits")).alias("shard")).agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")
    )
    fits = sized.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    named = levels.select("cell", F.substring("cell", F.lit(1), F.col("bits")).alias("shard")).join(fits, "shard")
    best = named.groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes"), F.length("shard")).alias("best"))
    return cells.select("cell").join(best, "cell", "left").select("cell", "best.*")


def shard_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Assign ``rows`` (with ``hash`` and ``bytes``, and any other columns) to shards of at most ``limit`` bytes.

    Adds ``shard``, the hash prefix as text of 0s and 1s, and ``shard_bytes``.  Equal hashes stay together as long as
    they fit; where they alone exceed the limit, their copies are numbered and split further.  A single row over
    the limit has a shard of its own.  Null ``bytes`` count as 0.
    """
    rows = rows.withColumn("bytes", F.coalesce("bytes", F.lit(0)))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(_LAST_BIT, ceil(log2(max(1.0, total / limit))) + 3)
    left, placed, stem = rows.withColumn("_hash", F.col("hash")).withColumn("_stem", F.lit("")), None, False
    while True:
        with_cell = left.withColumn("_cell", F.concat("_stem", _prefix("_hash", high)))
        cells = with_cell.groupBy(F.col("_cell").alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        offset = _LAST_BIT if stem else 0
        directory = materialize(_directory(cells, low + offset, high + offset, limit), "directory").withColumnRenamed("cell", "_cell")
        done = with_cell.join(directory.where("shard is not null"), "_cell").drop("_cell", "_hash", "_stem")
        placed = done if placed is None else placed.unionByName(done)
        over = directory.where("shard is null").select("_cell")
        if over.isEmpty():
            return placed
        left = materialize(with_cell.join(over, "_cell").drop("_cell"), "oversized")
        if high == _LAST_BIT:
            numbered = F.xxhash64("hash", F.monotonically_increasing_id())
            left = materialize(left.withColumn("_stem", _prefix("hash", _LAST_BIT)).withColumn("_hash", numbered), "copies")
            low, high, stem = 1, 8, True
        else:
            low, high = high + 1, min(_LAST_BIT, high + 8)


def shard_documents(docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """Shards of ``docs`` (``doc_id``, ``text``) by the UTF-8 size of their texts: ``doc_id``, ``bytes``, ``shard``, ``shard_bytes``."""
    sized = docs.select("doc_id", F.octet_length("text").cast("bigint").alias("bytes"), F.xxhash64("doc_id", "text").alias("hash"))
    return shard_rows(materialize(sized, "document-sizes"), limit).select("doc_id", "bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20) -> None:
    """Write all columns of ``docs`` under ``path``, one folder per shard (``shard=b<bits>``) with one file in each.

    The letter keeps readers from taking the bits for a number, in which leading zeros would be lost.
    If ``docs`` has a column named ``shard``, the folders' name gets as many underscores as it needs to differ.
    """
    name = "shard"
    while name in (c.lower() for c in docs.columns):
        name += "_"
    rows = docs.select(F.struct("*").alias("row"), F.octet_length("text").cast("bigint").alias("bytes"), F.xxhash64("doc_id", "text").alias("hash"))
    placed = shard_rows(rows, limit).select("row.*", F.concat(F.lit("b"), "shard").alias(name))
    placed.repartition(name).write.partitionBy(name).parquet(path)
