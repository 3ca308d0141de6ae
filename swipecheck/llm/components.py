"""Connected components of an undirected graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipecheck.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``) to the smallest node it is connected to.

    Alternating large-star and small-star steps rewrite the edges until each node points straight at its
    component's smallest one; the number of rounds grows with the logarithm of the component size.  Each round is
    written to shared storage, so lineage stays short.  Edges with a null end and loops are ignored.  Returns
    ``node`` and ``component``; a node that is its component's smallest has no row.
    """
    current = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = _fingerprint(current)
    while mark[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        current = materialize(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        before, mark = mark, _fingerprint(current)
        if before == mark:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())
