"""Positions 1..N in a total order, computed without gathering rows in one task.

The rows are range-partitioned and sorted by Spark; each row's position is its
partition's offset (a prefix sum over per-partition counts, one number per
partition) plus its place inside the partition.  The sorted data is
written to shared storage first so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.session import materialize

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (which must be a total order)."""
    s = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "positions")
    s = s.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(_LOW_BITS))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to broadcast.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    out = s.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mid", "_pid", "_local", "_offset"
    )
