"""Scoring: how familiar a transaction is to its user's history, and the decision.

For a transaction of user u with history H (u's profile rows):

* 25 points if its category occurs in H, 15 if its vendor does (any category);
* 15 points if amount * |H| < 2 * sum(H) (sum > 0) or amount * |H| > 2 * sum(H)
  (sum < 0): under twice the mean, compared exactly on decimals;
* 28 / 1.25^(r-1) for the category's rank r in H and 17 / 1.1^(r-1) for the
  vendor's rank, nothing when unseen.

A score of at least 65 is APPROVED, otherwise REJECTED.  A user with no
history scores 0.  Every variant of the job (fixed history, growing history,
stream) supplies the same four profile columns and shares these expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipecheck.functions.amounts import amount_value
from swipecheck.schemas import DECISION_FIELDS, TOTAL_TYPE


@dataclass(frozen=True)
class ScoringRules:
    """Weights, decay rates and the approval threshold."""

    category_seen_points: int = 25
    vendor_seen_points: int = 15
    usual_amount_points: int = 15
    usual_amount_ratio: int = 2
    category_rank_points: float = 28.0
    category_rank_decay: float = 1.25
    vendor_rank_points: float = 17.0
    vendor_rank_decay: float = 1.1
    threshold: float = 65.0


DEFAULT_RULES = ScoringRules()


def attach_profile(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Give each request its user's purchases, total, category rank and vendor rank.

    One left join on user_id; the ranks come from the per-user maps.  A user
    without profile rows gets 0 purchases and a 0.00 total.
    """
    p = profiles.select(
        "user_id",
        F.col("purchases").alias("_purchases"),
        F.col("total_amount").alias("_total"),
        "category_rank_map",
        "vendor_rank_map",
    )
    joined = requests.join(p, "user_id", "left")
    return (
        joined.withColumn("purchases", F.coalesce("_purchases", F.lit(0).cast("bigint")))
        .withColumn("total_amount", F.coalesce("_total", F.lit(0).cast(TOTAL_TYPE)))
        .withColumn("category_rank", F.col("category_rank_map")[F.col("transaction_type")].cast("int"))
        .withColumn("vendor_rank", F.col("vendor_rank_map")[F.col("vendor")].cast("int"))
        .drop("_purchases", "_total", "category_rank_map", "vendor_rank_map")
    )


def amount_points(amount: Column, purchases: Column, total: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    a = amount_value(amount)
    lhs = a * purchases
    rhs = F.lit(rules.usual_amount_ratio) * total
    usual = ((total > 0) & (lhs < rhs)) | ((total < 0) & (lhs > rhs))
    return F.when(F.coalesce(usual, F.lit(False)), F.lit(rules.usual_amount_points)).otherwise(F.lit(0))


def rank_points(rank: Column, base: float, decay: float) -> Column:
    return F.coalesce(F.lit(base) / F.pow(F.lit(decay), rank - 1), F.lit(0.0))


def category_rank_points(rank: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    return rank_points(rank, rules.category_rank_points, rules.category_rank_decay)


def vendor_rank_points(rank: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    return rank_points(rank, rules.vendor_rank_points, rules.vendor_rank_decay)


def seen_points(rank: Column, points: int) -> Column:
    return F.when(rank.isNotNull(), F.lit(points)).otherwise(F.lit(0))


def raw_score(
    amount: Column,
    purchases: Column,
    total: Column,
    category_rank: Column,
    vendor_rank: Column,
    rules: ScoringRules = DEFAULT_RULES,
) -> Column:
    """The unrounded score from the four profile columns."""
    return (
        seen_points(category_rank, rules.category_seen_points)
        + seen_points(vendor_rank, rules.vendor_seen_points)
        + amount_points(amount, purchases, total, rules)
        + category_rank_points(category_rank, rules)
        + vendor_rank_points(vendor_rank, rules)
    ).cast("double")


def decide_columns(profiled: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add ``score`` (6 decimals) and ``approval_status``; both null when ``error`` is set.

    The threshold is compared against the unrounded score.
    """
    raw = raw_score(
        F.col("amount"),
        F.col("purchases"),
        F.col("total_amount"),
        F.col("category_rank"),
        F.col("vendor_rank"),
        rules,
    )
    ok = F.col("error").isNull()
    return profiled.withColumn("_raw", F.when(ok, raw)).select(
        *[c for c in profiled.columns],
        F.round("_raw", 6).alias("score"),
        F.when(ok, F.when(F.col("_raw") >= rules.threshold, "APPROVED").otherwise("REJECTED")).alias(
            "approval_status"
        ),
    )


def decide(requests: DataFrame, profiles: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Score and decide parsed requests (7 fields + error) against fixed profiles."""
    return decide_columns(attach_profile(requests, profiles), rules)


def decision_records(decided: DataFrame) -> DataFrame:
    """Published decisions: key = user_id bytes, value = JSON of the 8 decision fields in order."""
    value = F.to_json(F.struct(*DECISION_FIELDS), {"ignoreNullFields": "false"})
    return decided.where(F.col("error").isNull()).select(
        *[c for c in ("partition", "offset") if c in decided.columns],
        F.encode("user_id", "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )
