"""Per-user spending profiles: counts, sums, first-seen order and ranks.

Profile rows are aggregated once by (user, category, vendor); every other
profile table rolls up from that small result, so the history is scanned once.
Windows only ever run over these aggregates, whose size per user is bounded by
the user's distinct categories and vendors, never by the user's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.schemas import TOTAL_TYPE


def profile_cells(prows: DataFrame) -> DataFrame:
    """Counts, amount sums and first seq per (user_id, transaction_type, vendor)."""
    return prows.groupBy("user_id", "transaction_type", "vendor").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount_value").alias("total_amount"),
        F.min("seq").alias("first_seq"),
    )


def category_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("user_id", "transaction_type").agg(
        F.sum("purchases").cast("bigint").alias("purchases"), F.min("first_seq").alias("first_seq")
    )


def vendor_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("user_id", "vendor").agg(
        F.sum("purchases").cast("bigint").alias("purchases"), F.min("first_seq").alias("first_seq")
    )


def spend_stats(cells: DataFrame) -> DataFrame:
    """Purchases, exact amount total and mean per user."""
    return (
        cells.groupBy("user_id")
        .agg(
            F.sum("purchases").cast("bigint").alias("purchases"),
            F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
        )
        .withColumn("mean_amount", F.col("total_amount").cast("double") / F.col("purchases"))
    )


def ranked(counts: DataFrame, value: str) -> DataFrame:
    """1-based position per user: most purchases first, then first seen, then the value.

    ``row_number``, not ``rank``: equal counts never share a place.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("purchases"), F.asc("first_seq"), F.asc(value))
    return counts.withColumn("rank", F.row_number().over(w))


def category_ranks(cells: DataFrame) -> DataFrame:
    return ranked(category_counts(cells), "transaction_type").select(
        "user_id", "transaction_type", "purchases", "rank"
    )


def vendor_ranks(cells: DataFrame) -> DataFrame:
    return ranked(vendor_counts(cells), "vendor").select("user_id", "vendor", "purchases", "rank")


def _as_map(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias(name))


def _entries(prows: DataFrame) -> DataFrame:
    """Every profile row as a category entry and a vendor entry, counted per (user, kind, value).

    The count is partial map-side, so a user with many rows collapses before
    the shuffle; later steps see at most one row per distinct value of a user.
    Amounts are summed in category entries only, since both kinds have the same total.
    """
    entries = prows.select(
        "user_id",
        "amount_value",
        "seq",
        F.explode(
            F.array(
                F.struct(F.lit("c").alias("kind"), F.col("transaction_type").alias("value")),
                F.struct(F.lit("v").alias("kind"), F.col("vendor").alias("value")),
            )
        ).alias("e"),
    ).select("user_id", "amount_value", "seq", "e.kind", "e.value")
    return entries.groupBy("user_id", "kind", "value").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.when(F.col("kind") == "c", F.col("amount_value"))).alias("total_amount"),
        F.min("seq").alias("first_seq"),
    )


def _listed(kind: str, item: Column) -> Column:
    """The items of a user's entries of one kind."""
    return F.collect_list(F.when(F.col("kind") == kind, item))


def _per_user(entries: DataFrame, categories: Column, vendors: Column) -> DataFrame:
    """Pack entries per user: purchases and total from the category entries, and one map per kind."""
    is_cat = F.col("kind") == "c"
    return entries.groupBy("user_id").agg(
        F.sum(F.when(is_cat, F.col("purchases"))).cast("bigint").alias("purchases"),
        F.sum(F.when(is_cat, F.col("total_amount"))).cast(TOTAL_TYPE).alias("total_amount"),
        categories,
        vendors,
    )


def user_profiles(prows: DataFrame) -> DataFrame:
    """One row per user: purchases, total, and count maps per category and per vendor (one pass)."""

    def counts(kind: str) -> Column:
        return F.map_from_entries(_listed(kind, F.struct("value", "purchases")))

    return _per_user(_entries(prows), counts("c").alias("category_counts"), counts("v").alias("vendor_counts"))


def scoring_profiles_from_rows(prows: DataFrame) -> DataFrame:
    """One row per user with what scoring needs: purchases, total and rank maps.

    A single chain over one scan of the profile rows: entries are counted per
    (user, kind, value), then ranked and packed into maps per user.  Only the first aggregation touches row-sized data.  Requests then
    join this table on ``user_id`` alone.
    """
    return scoring_profiles_from_entries(_entries(prows))


def scoring_profiles_from_entries(entries: DataFrame) -> DataFrame:
    """The same from counted entries: ``user_id``, ``kind`` (c or v), ``value``, ``purchases``, ``total_amount`` and ``first_seq``."""

    def ranks(kind: str) -> Column:
        """Value -> place, most purchases first, then first seen; sorted where the user's entries meet for their map."""
        entry = F.struct((-F.col("purchases")).alias("fewer"), "first_seq", "value")
        best_first = F.array_sort(_listed(kind, entry))
        return F.map_from_arrays(best_first["value"], F.transform(best_first, lambda _, i: i + 1))

    return _per_user(entries, ranks("c").alias("category_rank_map"), ranks("v").alias("vendor_rank_map"))


def scoring_profiles(cells: DataFrame) -> DataFrame:
    """Scoring profiles from per (user, category, vendor) aggregates."""
    spend = spend_stats(cells).select("user_id", "purchases", "total_amount")
    cats = _as_map(category_ranks(cells), "transaction_type", "rank", "category_rank_map")
    vends = _as_map(vendor_ranks(cells), "vendor", "rank", "vendor_rank_map")
    return spend.join(cats, "user_id").join(vends, "user_id")
