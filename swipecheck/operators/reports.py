"""Reports over the decision table: filters, totals, filter choices and sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.operators.ordering import with_positions
from swipecheck.schemas import DECISION_FIELDS, REPORT_COLUMNS


def scan_decisions(table: DataFrame) -> DataFrame:
    """Every stored decision with the 8 report columns, user_id first."""
    return table.select(*REPORT_COLUMNS)


def filter_by_users(df: DataFrame, users: Sequence[str] = ()) -> DataFrame:
    """Rows of the selected users (exact strings); selecting nobody keeps every row."""
    return df.where(F.col("user_id").isin(list(users))) if users else df


def filter_by_status(df: DataFrame, statuses: Sequence[str] = ()) -> DataFrame:
    """Rows with the selected statuses (exact strings); selecting nothing keeps every row."""
    return df.where(F.col("approval_status").isin(list(statuses))) if statuses else df


def total_transactions(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("total_transactions"))


def decision_report(table: DataFrame, users: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    """Filtered report rows, each carrying the unfiltered row count.

    The total is a scalar subquery, evaluated once and shipped as a value.
    """
    total = total_transactions(table).scalar()
    rows = scan_decisions(table).transform(filter_by_users, users).transform(filter_by_status, statuses)
    return rows.select(*REPORT_COLUMNS, total.alias("total_transactions"))


def decision_totals(table: DataFrame) -> DataFrame:
    return table.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("approval_status") == "APPROVED").alias("approved"),
        F.count_if(F.col("approval_status") == "REJECTED").alias("rejected"),
    )


def filter_options(table: DataFrame, users: Sequence[str] = ()) -> DataFrame:
    """Choices of the user filter and of the status filter, in binary string order."""
    user_vals = table.where(F.col("user_id").isNotNull()).select(F.lit("user_id").alias("filter"), F.col("user_id").alias("value")).distinct()
    status_vals = (
        filter_by_users(table, users)
        .where(F.col("approval_status").isNotNull())
        .select(F.lit("approval_status").alias("filter"), F.col("approval_status").alias("value"))
        .distinct()
    )
    out = []
    for vals in (user_vals, status_vals):
        out.append(with_positions(vals, [F.col("value").asc()]))
    return out[0].unionByName(out[1]).select("filter", "value", "position")


def sort_report(table: DataFrame, column: str = "amount", ascending: bool = True) -> DataFrame:
    """Report rows with their 1-based place when sorted as text by ``column``.

    Nulls come first ascending and last descending; ties break on the 8 columns
    in table order, so only identical rows tie.
    """
    if column not in DECISION_FIELDS:
        raise ValueError(f"unknown column {column!r}")
    first = F.col(column).asc_nulls_first() if ascending else F.col(column).desc_nulls_last()
    ties = [F.col(c).asc_nulls_first() for c in DECISION_FIELDS]
    ranked = with_positions(scan_decisions(table), [first, *ties])
    return ranked.select("position", *REPORT_COLUMNS)


def preview(df: DataFrame, n: int = 20, order: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    A distributed top-n (each task keeps its n smallest rows); numbering then
    runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(pos.alias("position"), *df.columns)


def threshold_backtest(decided: DataFrame) -> DataFrame:
    """Compare decisions at every whole threshold from 0 to 100 with the recorded ones.

    ``decided`` has ``score`` and the recorded ``approval_status``; rows with any other status than APPROVED or
    REJECTED are left out.  Scores are first counted per whole number, so only about 200 rows meet the thresholds.
    """
    known = decided.where(F.col("approval_status").isin("APPROVED", "REJECTED"))
    levels = known.groupBy(F.floor("score").alias("level"), "approval_status").agg(F.count(F.lit(1)).alias("n"))
    thresholds = F.explode(F.sequence(F.lit(0), F.lit(100))).alias("threshold")
    # A row that counts nothing keeps every threshold in the report.
    none = decided.sparkSession.range(1).select(F.lit(0).cast("bigint"), F.lit("APPROVED"), F.lit(0).cast("bigint"))
    met = levels.union(none).select(thresholds, "level", "approval_status", "n")
    passes, recorded = F.col("level") >= F.col("threshold"), F.col("approval_status") == "APPROVED"
    counts = {
        "still_approved": passes & recorded,
        "still_rejected": ~passes & ~recorded,
        "newly_approved": passes & ~recorded,
        "newly_rejected": ~passes & recorded,
    }
    return met.groupBy("threshold").agg(*[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in counts.items()])
