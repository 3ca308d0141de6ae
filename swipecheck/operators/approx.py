"""Estimates: distinct users, amount quantiles and heavy-hitter vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipecheck.schemas import AMOUNT_TYPE
from swipecheck.session import materialize


def approx_distinct_users(table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per approval status."""
    return table.groupBy("approval_status").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_estimate")
    )


def approx_amount_quantiles(prows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amount per category from mergeable sketches.

    ``accuracy`` bounds the rank error to n / accuracy.
    """
    q = F.percentile_approx("amount_value", [0.5, 0.9, 0.99], accuracy)
    agg = prows.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
    return agg.select(
        "transaction_type",
        "purchases",
        *[F.col("_q")[i].cast(AMOUNT_TYPE).alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def top_vendors(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Vendors carrying at least ``share`` of requests with a vendor.

    Counts come from a hash aggregate with map-side combining, so they are
    exact.  The per-vendor counts are stored once, and the total is summed
    from them, so the requests are read and parsed a single time.
    """
    counts = materialize(
        requests.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(F.count(F.lit(1)).alias("count_estimate")),
        "vendor-counts",
    )
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.where(F.col("count_estimate") >= total * F.lit(share))
