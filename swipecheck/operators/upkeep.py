"""Upkeep of the stored history: decisions fed back into it, repairs, and monthly statements drawn from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.functions.amounts import amount_ok, amount_value
from swipecheck.operators.history import current_rows, latest_per_key, request_error
from swipecheck.operators.ordering import with_positions
from swipecheck.schemas import DECISION_FIELDS, TOTAL_TYPE

HISTORY_COLUMNS = [*DECISION_FIELDS, "created_at", "stored_at", "seq"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def history_with_decisions(history: DataFrame, decisions: DataFrame) -> DataFrame:
    """Current rows of ``history`` after ``decisions`` were appended to it, in the order of their messages.

    ``decisions`` are parsed decision messages with ``timestamp``, ``partition`` and ``offset``; those without a transaction id
    are left out.  A decision replaces the row with its transaction id, whatever its status.
    """
    written = ["timestamp", "partition", "offset"]
    latest = latest_per_key(decisions.where(F.col("transaction_id").isNotNull()), "transaction_id", written)
    last = history.agg(F.max("seq")).first()[0] or 0
    rows = with_positions(latest, written).select(
        *DECISION_FIELDS, F.col("timestamp").alias("created_at"), F.current_timestamp().alias("stored_at"), (F.lit(last) + F.col("position")).alias("seq")
    )
    return current_rows(history.select(*HISTORY_COLUMNS).unionByName(rows))


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def _caseless(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def repair_history(history: DataFrame, vendors: DataFrame) -> DataFrame:
    """Current rows with account ids, amounts and categories in their plain form, and ``error`` where one is still unusable.

    Account ids lose blanks around them and leading zeros, amounts blanks and a leading ``$`` where that leaves a plain amount.
    A missing category is taken from the vendor's entry in ``vendors`` (``vendor``, ``category``), another spelling of one
    listed category becomes that category.  Repairing again changes nothing.
    """
    user = _trimmed(F.col("user_id"))
    amount = F.regexp_replace(_trimmed(F.col("amount")), r"^\$ *", "")
    listed = vendors.groupBy("vendor").agg(F.min("category").alias("_listed"))
    spelled = vendors.groupBy(_caseless(F.col("category")).alias("_spelling")).agg(F.min("category").alias("_category"), F.count_distinct("category").alias("_n"))
    rows = current_rows(history.select(*HISTORY_COLUMNS)).withColumn("_spelling", _caseless(_trimmed(F.col("transaction_type"))))
    joined = rows.join(listed, "vendor", "left").join(spelled.where("_n = 1"), "_spelling", "left")
    repaired = joined.withColumns({
        "user_id": F.when(user.rlike(r"^[0-9]+\z"), F.regexp_replace(user, "^0+(?=[0-9])", "")).otherwise(user),
        "amount": F.when(amount_ok(amount), amount).otherwise(F.col("amount")),
        "transaction_type": F.when(F.col("transaction_type").isNull(), F.col("_listed")).otherwise(F.coalesce("_category", "transaction_type")),
    })
    return repaired.select(*HISTORY_COLUMNS).withColumn("error", request_error())


def monthly_statements(history: DataFrame) -> DataFrame:
    """Approved transactions of each user by month (UTC): charges, refunds, what is due and the balance so far.

    Rows whose amount is missing or not plain are counted as ``unbilled`` and change no sum.
    """
    columns = ["transaction_id", "user_id", "amount", "approval_status", "created_at", "seq"]
    approved = current_rows(history.select(*columns)).where(F.col("approval_status") == "APPROVED")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int"))
    value = amount_value("amount")
    total = lambda amounts: F.coalesce(F.sum(amounts), F.lit(0)).cast(TOTAL_TYPE)
    months = approved.groupBy("user_id", F.trunc(day, "month").alias("month")).agg(
        F.count(value).alias("transactions"),
        total(F.when(value > 0, value)).alias("charged"),
        total(F.when(value < 0, -value)).alias("refunded"),
        F.count_if(value.isNull()).alias("unbilled"),
    )
    due = (F.col("charged") - F.col("refunded")).cast(TOTAL_TYPE)
    so_far = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    billed = months.withColumn("due", due).withColumn("balance", F.sum("due").over(so_far).cast(TOTAL_TYPE))
    return billed.select("user_id", "month", "transactions", "charged", "refunded", "due", "balance", "unbilled")
