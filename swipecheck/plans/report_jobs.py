"""Reports over the decision table built from the decision topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipecheck.operators import approx, reports
from swipecheck.operators import history as hist
from swipecheck.plans import common, stream_jobs
from swipecheck.streaming import jobs as stream_ops
from swipecheck.schemas import DECISION_FIELDS
from swipecheck.session import scratch_path
from swipecheck.sources import catalog


def scan_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.scan_decisions(common.decision_table(spark, base_dir))


def filter_by_users(spark: SparkSession, base_dir: str, users: list[str] | None = None) -> DataFrame:
    users = ["900"] if users is None else users
    return reports.filter_by_users(scan_decisions(spark, base_dir), users)


def filter_by_status(spark: SparkSession, base_dir: str, statuses: list[str] | None = None) -> DataFrame:
    statuses = ["REJECTED"] if statuses is None else statuses
    return reports.filter_by_status(scan_decisions(spark, base_dir), statuses)


def total_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_transactions(common.decision_table(spark, base_dir))


def decision_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.decision_totals(common.decision_table(spark, base_dir))


def decision_dashboard(
    spark: SparkSession, base_dir: str, users: list[str] | None = None, statuses: list[str] | None = None, decisions: DataFrame | None = None
) -> DataFrame:
    """The dashboard: decisions of the chosen users and statuses plus the unfiltered total.

    Pass the stored decision table as ``decisions`` where there is one; otherwise the topic is parsed and stored first.
    """
    table = decisions if decisions is not None else common.stored_decision_table(spark, base_dir, reports.REPORT_COLUMNS)
    return reports.decision_report(table, users or [], statuses or [])


def filter_options(spark: SparkSession, base_dir: str, users: list[str] | None = None) -> DataFrame:
    return reports.filter_options(common.stored_decision_table(spark, base_dir, ["user_id", "approval_status"]), users or [])


def sort_report(spark: SparkSession, base_dir: str, column: str = "amount", ascending: bool = True) -> DataFrame:
    return reports.sort_report(common.decision_table(spark, base_dir), column, ascending)


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_users(common.decision_table(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(hist.profile_rows(common.history(spark, base_dir)))


def history_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.history_quality_report(common.history(spark, base_dir))


def upsert_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduce the history to its current rows, write the reduced table and return it."""
    out = scratch_path(spark, "current_history")
    hist.current_rows(common.history(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def upsert_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep one decision per transaction id, the latest (timestamp, partition, offset) winning.

    The decision topic streams into a log whose micro-batches overwrite their
    own partitions, so a replayed micro-batch changes nothing; the reduced
    key-value table is then written and returned.
    """
    root = scratch_path(spark, "decision_items")
    stream_ops.log_decisions(stream_jobs.topic_stream(spark, base_dir, "decision_messages", ["txn-decisions"]), root + "/log", root + "/checkpoint")
    items = stream_ops.current_items(spark.read.parquet(root + "/log"))
    items.write.mode("overwrite").parquet(root + "/items")
    return spark.read.parquet(root + "/items")


def append_batches_by_name(spark: SparkSession, batches: list[DataFrame]) -> DataFrame:
    """Create an empty decision table, append each batch by column name and read it back.

    Columns are matched by name, so a batch may list them in any order.
    """
    location = scratch_path(spark, "decision_table")
    name = "decisions_" + location.rsplit("-", 1)[1]
    catalog.recreate_table(spark, name, DECISION_FIELDS, "parquet", location)
    for batch in batches:
        catalog.append_by_name(batch, name)
    return spark.table(name).select(*DECISION_FIELDS)


def category_vendor_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current history rows whose vendor the vendor list files under another category.

    One row per (vendor, transaction_type) with the vendor's listed category and
    the number of current rows; categories compare as exact strings, so case or
    space variants of a category show up here too.  Vendors missing from the
    list are not reported.  The vendor list is a small fixed table; Spark
    broadcasts it when its measured size is under the broadcast threshold.
    """
    rows = common.history(spark, base_dir).select("transaction_id", "seq", "vendor", "transaction_type")
    cur = hist.current_rows(rows).where(F.col("vendor").isNotNull())
    listed = common.table(spark, base_dir, "vendor_catalog").select("vendor", F.col("category").alias("listed_category"))
    joined = cur.join(listed, "vendor")
    return (
        joined.where(~F.col("transaction_type").eqNullSafe(F.col("listed_category")))
        .groupBy("vendor", "transaction_type", "listed_category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


CATEGORY_VENDOR_MISMATCHES_SQL = """
WITH cur AS (
  SELECT * FROM txn_history QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
)
SELECT c.vendor, c.transaction_type, v.category AS listed_category, count(*) AS rows
FROM cur c JOIN vendor_catalog v ON v.vendor = c.vendor
WHERE c.transaction_type IS DISTINCT FROM v.category
GROUP BY ALL
"""



# --- Reference SQL (DuckDB) for the jobs above, used by the tests. ---

_REPORT_COLS_SQL = "user_id, transaction_id, card_number, amount, description, transaction_type, vendor, approval_status"

SCAN_DECISIONS_SQL = f"WITH {common.DECISION_TABLE_SQL} SELECT {_REPORT_COLS_SQL} FROM decisions"

FILTER_BY_USERS_SQL = f"WITH {common.DECISION_TABLE_SQL} SELECT {_REPORT_COLS_SQL} FROM decisions WHERE user_id = '900'"

FILTER_BY_STATUS_SQL = (
    f"WITH {common.DECISION_TABLE_SQL} SELECT {_REPORT_COLS_SQL} FROM decisions WHERE approval_status = 'REJECTED'"
)

TOTAL_TRANSACTIONS_SQL = f"WITH {common.DECISION_TABLE_SQL} SELECT count(*) AS total_transactions FROM decisions"

DECISION_DASHBOARD_SQL = f"""
WITH {common.DECISION_TABLE_SQL}
SELECT {_REPORT_COLS_SQL}, (SELECT count(*) FROM decisions) AS total_transactions FROM decisions
"""

DECISION_TOTALS_SQL = f"""
WITH {common.DECISION_TABLE_SQL}
SELECT count(DISTINCT user_id) AS users, count(*) FILTER (WHERE approval_status = 'APPROVED') AS approved,
  count(*) FILTER (WHERE approval_status = 'REJECTED') AS rejected
FROM decisions
"""

FILTER_OPTIONS_SQL = f"""
WITH {common.DECISION_TABLE_SQL},
vals AS (
  SELECT DISTINCT 'user_id' AS filter, user_id AS value FROM decisions WHERE user_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'approval_status', approval_status FROM decisions WHERE approval_status IS NOT NULL
)
SELECT filter, value, row_number() OVER (PARTITION BY filter ORDER BY value COLLATE "binary") AS position FROM vals
"""

SORT_REPORT_SQL = f"""
WITH {common.DECISION_TABLE_SQL}
SELECT row_number() OVER (ORDER BY amount ASC NULLS FIRST, transaction_id ASC NULLS FIRST, user_id ASC NULLS FIRST,
    card_number ASC NULLS FIRST, amount ASC NULLS FIRST, description ASC NULLS FIRST,
    transaction_type ASC NULLS FIRST, vendor ASC NULLS FIRST, approval_status ASC NULLS FIRST) AS position,
  {_REPORT_COLS_SQL}
FROM decisions
"""

UPSERT_DECISIONS_SQL = f"""
WITH {common.DECISION_TABLE_SQL}
SELECT transaction_id, user_id, card_number, amount, description, transaction_type, vendor, approval_status,
  "partition", "offset"
FROM decisions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

UPSERT_BY_KEY_SQL = """
SELECT * FROM txn_history QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
"""

HISTORY_QUALITY_REPORT_SQL = f"""
WITH h AS (
  SELECT *, count(*) OVER (PARTITION BY seq) AS seq_n, max(seq) OVER (PARTITION BY transaction_id) AS max_seq
  FROM txn_history
)
SELECT 'replayed_copy' AS issue, (SELECT count(*) - count(DISTINCT seq) FROM txn_history) AS rows
UNION ALL SELECT 'corrected_id', count(*) FILTER (WHERE seq < max_seq) FROM h
UNION ALL SELECT 'missing_field', count(*) FILTER (WHERE user_id IS NULL OR transaction_type IS NULL OR vendor IS NULL) FROM h
UNION ALL SELECT 'bad_amount', count(*) FILTER (WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, {common.AMOUNT_REGEX_SQL})) FROM h
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM h
UNION ALL SELECT 'late_store', count(*) FILTER (WHERE stored_at > created_at + INTERVAL 1 HOUR) FROM h
"""
