"""The append-only transaction history: current rows, amounts and defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipecheck.functions.amounts import amount_ok, amount_value
from swipecheck.schemas import REQUIRED_FIELDS


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``.

    An aggregate rather than a window, so replayed copies and a hot key are
    collapsed map-side before the shuffle.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c != key]  # the key itself is shuffled as such
    latest = df.groupBy(F.col(f"`{key}`")).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return latest.select(*[F.col(f"`{c}`") if c == key else F.col("_row").getField(c).alias(c) for c in df.columns])


def current_rows(history: DataFrame) -> DataFrame:
    """The current item per transaction id: the row with the greatest seq wins."""
    return latest_per_key(history, "transaction_id", ["seq"])


def with_amounts(df: DataFrame) -> DataFrame:
    """Add ``amount_value`` (exact decimal or null) and ``amount_ok``."""
    return df.withColumn("amount_value", amount_value("amount")).withColumn("amount_ok", amount_ok("amount"))


def parse_amounts(history: DataFrame) -> DataFrame:
    return with_amounts(history.select("seq", "transaction_id", "amount"))


def request_error(df_cols_required: list[str] = REQUIRED_FIELDS) -> F.Column:
    """'missing_field' when a needed field is null, else 'bad_amount' for amount text that is not plain."""
    missing = None
    for c in df_cols_required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    return F.when(missing, F.lit("missing_field")).when(~amount_ok("amount"), F.lit("bad_amount"))


def profile_rows(history: DataFrame) -> DataFrame:
    """Current rows that can build a profile: user, category and vendor present, amount plain.

    The stored approval status is ignored, so rejected purchases count too.
    """
    cur = current_rows(history.select("transaction_id", "user_id", "transaction_type", "vendor", "amount", "seq"))
    return (
        cur.where(
            F.col("user_id").isNotNull()
            & F.col("transaction_type").isNotNull()
            & F.col("vendor").isNotNull()
            & amount_ok("amount")
        )
        .withColumn("amount_value", amount_value("amount"))
    )


def history_quality_report(history: DataFrame) -> DataFrame:
    """Count stored rows per kind of defect; every kind is listed, 0 when absent.

    Row flags are summed inside the (transaction_id, seq) aggregation.  Rows are
    shuffled once, by transaction id, which serves both groupings.
    """
    flags = {
        "missing_field": F.col("user_id").isNull() | F.col("transaction_type").isNull() | F.col("vendor").isNull(),
        "bad_amount": F.col("amount").isNotNull() & ~amount_ok("amount"),
        "null_amount": F.col("amount").isNull(),
        "late_store": F.col("stored_at") > F.col("created_at") + F.expr("INTERVAL 1 HOUR"),
    }
    flagged = history.select("transaction_id", "seq", *[cond.alias(name) for name, cond in flags.items()])
    by_seq = flagged.repartition("transaction_id").groupBy("transaction_id", "seq").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(name).alias(name) for name in flags]
    )
    by_id = by_seq.groupBy("transaction_id").agg(
        F.sum(F.col("n") - 1).alias("replayed_copy"),
        (F.sum("n") - F.max_by("n", "seq")).alias("corrected_id"),
        *[F.sum(name).alias(name) for name in flags],
    )
    issues = ["replayed_copy", "corrected_id", *flags]
    totals = by_id.agg(*[F.coalesce(F.sum(i), F.lit(0)).cast("bigint").alias(i) for i in issues])
    stack = "stack(6, " + ", ".join(f"'{i}', `{i}`" for i in issues) + ") as (issue, rows)"
    return totals.selectExpr(stack)
