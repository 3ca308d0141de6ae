"""Synthetic transactions drawn from the vendor list.

Every draw is a hash of (seed, field, row id), so the same n, users and seed
give the same rows on any cluster and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _draw(seed: int, field: str, modulus: Column | int) -> Column:
    """A uniform integer in [0, modulus) from the row id."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col("id"))
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(h, m.cast("bigint"))


def _money_text(cents: Column) -> Column:
    """Cents to text without padding or trailing zeros: 1250 -> '12.5', 700 -> '7'."""
    s = (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")


def generate_transactions(spark: SparkSession, catalog: DataFrame, n: int, users: int, seed: int) -> DataFrame:
    """``n`` transactions: ids '0'..'n-1', uniform user, card digits, amount 1..201,
    a uniform category and a uniform vendor of that category."""
    cats = catalog.groupBy("category").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("vendor_index", "vendor"))), lambda x: x["vendor"]).alias(
            "vendors"
        )
    )
    cats = cats.withColumn("cat_idx", F.row_number().over(Window.orderBy("category")) - 1)
    n_cats = cats.agg(F.count(F.lit(1))).scalar()
    base = spark.range(n).select(
        "id",
        F.col("id").cast("string").alias("transaction_id"),
        _draw(seed, "user", users).cast("string").alias("user_id"),
        F.lpad(_draw(seed, "card", 10**12).cast("string"), 12, "0").alias("card_number"),
        _money_text(100 + _draw(seed, "amount", 20001)).alias("amount"),
        F.lit("description").alias("description"),
        _draw(seed, "category", n_cats).cast("int").alias("cat_idx"),
    )
    # The vendor list is a small fixed table, so broadcasting it is safe.
    joined = base.join(F.broadcast(cats), "cat_idx")
    vendor = F.element_at(
        F.col("vendors"), (_draw(seed, "vendor", F.size("vendors")) + 1).cast("int")
    )
    return joined.select(
        "transaction_id", "user_id", "card_number", "amount", "description",
        F.col("category").alias("transaction_type"), vendor.alias("vendor"),
    )
