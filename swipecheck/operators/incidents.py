"""Incidents: runs of one user's rejected transactions that follow closely on one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.functions.amounts import amount_value
from swipecheck.operators.ordering import with_positions
from swipecheck.schemas import TOTAL_TYPE


def rejection_incidents(decisions: DataFrame, gap: str = "1 hour", chunk_rows: int = 100_000) -> DataFrame:
    """One row per incident: a longest run of a user's rejected transactions, each at most ``gap`` after the one before.

    ``decisions`` has one row per transaction (``transaction_id``, ``user_id``, ``amount``, ``vendor``, ``approval_status``,
    ``timestamp``).  All users' rows are sorted together and cut into chunks of equal size, so a user with most of the rows is
    spread over many tasks; each chunk only has to know the last row of the one before.
    """
    rejected = decisions.where((F.col("approval_status") == "REJECTED") & F.col("user_id").isNotNull())
    rows = with_positions(rejected.select("transaction_id", "user_id", "amount", "vendor", "timestamp"), ["user_id", "timestamp", "transaction_id"])
    rows = rows.withColumn("chunk", F.floor((F.col("position") - 1) / chunk_rows))
    place = F.struct("user_id", "timestamp")
    ends = rows.groupBy((F.col("chunk") + 1).alias("chunk")).agg(F.max_by(place, "position").alias("end"))
    inside = Window.partitionBy("chunk").orderBy("position")
    before = F.coalesce(F.lag(place).over(inside), F.col("end"))
    follows = (before["user_id"] == F.col("user_id")) & (F.col("timestamp") <= before["timestamp"] + F.expr(f"INTERVAL {gap}"))
    started = rows.join(ends, "chunk", "left").withColumn("_new", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
    counted = started.withColumn("_local", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # One row per chunk numbers the incidents of all chunks.
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = started.groupBy("chunk").agg(F.sum("_new").alias("_n")).select("chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = counted.join(offsets, "chunk").withColumn("_incident", F.col("_before") + F.col("_local"))
    return numbered.groupBy("user_id", "_incident").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("rejections"),
        F.coalesce(F.sum(amount_value("amount")), F.lit(0)).cast(TOTAL_TYPE).alias("amount_total"), F.count_distinct("vendor").alias("vendors"),
    ).drop("_incident")
