"""Jobs over transaction files, text tables and generated data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipecheck.operators import messages as msg
from swipecheck.operators import scoring
from swipecheck.operators.generate import generate_transactions as generate
from swipecheck.plans import common
from swipecheck.schemas import CLICK_FIELDS, REQUEST_TOPIC, SHORT_TXN_FIELDS, TXN_FIELDS
from swipecheck.session import scratch_path
from swipecheck.sources import catalog, csv_files, topics


def read_transactions_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions of every file in the stored file lines, header skipped."""
    return csv_files.parse_transaction_lines(common.table(spark, base_dir, "txn_csv_lines"))


def write_transactions_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stored history as transaction files and return what reading them back gives."""
    out = scratch_path(spark, "transaction_files")
    csv_files.write_transactions_csv(common.history(spark, base_dir).select(*TXN_FIELDS), out)
    return csv_files.read_transactions_csv(spark, out).select(*TXN_FIELDS)


def screen_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide every data row of the transaction files against the stored history."""
    rows = read_transactions_csv(spark, base_dir)
    rows = rows.withColumn("error", csv_files.file_row_error())
    decided = scoring.decide(rows, common.scoring_profiles(spark, base_dir))
    return decided.select("file_name", "line_no", "transaction_id", "user_id", "score", "approval_status", "error")


def replay_csv_to_request_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish each data row of the transaction files as a JSON scoring request; return the messages."""
    rows = read_transactions_csv(spark, base_dir)
    value = F.to_json(F.struct(*TXN_FIELDS), {"ignoreNullFields": "false"})
    messages = rows.select(
        "file_name",
        "line_no",
        F.encode("user_id", "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(REQUEST_TOPIC).alias("topic"),
    )
    out = scratch_path(spark, "request_topic")
    topics.write_topic_files(messages, out)
    return spark.read.parquet(out).select("file_name", "line_no", "key", "value")


def generate_transactions(spark: SparkSession, base_dir: str, n: int | None = None, users: int = 1000, seed: int = 42) -> DataFrame:
    """Synthetic transactions from the vendor list; by default as many as the stored history has rows."""
    catalog_df = common.table(spark, base_dir, "vendor_catalog")
    rows = n if n is not None else common.history(spark, base_dir).count()
    return generate(spark, catalog_df, rows, users, seed)


def load_short_txn_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace an external four-column table with one batch of short transactions."""
    name = "short_txns_" + scratch_path(spark, "t").rsplit("-", 1)[1]
    location = scratch_path(spark, "short_txn_table")
    catalog.recreate_table(spark, name, SHORT_TXN_FIELDS, "parquet", location)
    batch = msg.parse_short_txns(common.short_txn_messages(spark, base_dir)).select(*SHORT_TXN_FIELDS)
    overwrite_unless_empty(batch, name)
    return spark.table(name)


def overwrite_unless_empty(batch: DataFrame, table: str) -> bool:
    """Replace the table's rows with ``batch``; an empty batch leaves the table as it was."""
    if batch.isEmpty():
        return False
    catalog.overwrite_by_position(batch, table)
    return True


def insert_clicks_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert parsed clicks into a new text table by column position and read it back."""
    name = "clicks_" + scratch_path(spark, "t").rsplit("-", 1)[1]
    location = scratch_path(spark, "click_table")
    catalog.recreate_table(spark, name, CLICK_FIELDS, "csv", location)
    clicks = msg.parse_clicks(common.click_messages(spark, base_dir)).select(*CLICK_FIELDS)
    catalog.insert_by_position(clicks, name)
    return spark.table(name)


# --- Reference SQL (DuckDB) for the jobs above, used by the tests. ---

READ_TRANSACTIONS_CSV_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM txn_csv_lines WHERE line_no > 1
),
t AS (
  SELECT file_name, line_no,
    list_transform(regexp_extract_all(' ' || body, ' (\|(?:[^|]|\|\|)*\||[^ ]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '|') AND ends_with(x, '|')
                THEN replace(x[2:length(x) - 1], '||', '|') ELSE x END) AS f
  FROM l WHERE body <> ''
)
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS user_id, f[3] AS card_number, f[4] AS amount,
  f[5] AS description, f[6] AS transaction_type, f[7] AS vendor,
  CASE WHEN len(f) < 7 THEN 'short_line' END AS error
FROM t
"""

# Transaction file rows, with empty fields counted as missing, scored against the history.
SCREEN_CSV_FILES_SQL = f"""
WITH {common.PROFILE_ROWS_SQL},
rows AS ({READ_TRANSACTIONS_CSV_SQL.replace("WITH l AS", "SELECT * FROM (WITH l AS", 1)})),
q AS (
  SELECT *, CASE WHEN error IS NOT NULL THEN error
    WHEN coalesce(user_id, '') = '' OR coalesce(amount, '') = '' OR coalesce(transaction_type, '') = ''
      OR coalesce(vendor, '') = '' THEN 'missing_field'
    WHEN NOT regexp_full_match(amount, {common.AMOUNT_REGEX_SQL}) THEN 'bad_amount' END AS err
  FROM rows
),
sc AS (
  SELECT q.*, CASE WHEN q.err IS NULL THEN
      (CASE WHEN cr.r IS NOT NULL THEN 25 ELSE 0 END) + (CASE WHEN vr.r IS NOT NULL THEN 15 ELSE 0 END)
      + (CASE WHEN (ss.s > 0 AND CAST(q.amount AS DECIMAL(18,2)) * ss.n < 2 * ss.s)
               OR (ss.s < 0 AND CAST(q.amount AS DECIMAL(18,2)) * ss.n > 2 * ss.s) THEN 15 ELSE 0 END)
      + coalesce(28.0 / pow(1.25, cr.r - 1), 0) + coalesce(17.0 / pow(1.1, vr.r - 1), 0) END AS raw
  FROM q
  LEFT JOIN ss ON ss.user_id = q.user_id
  LEFT JOIN cr ON cr.user_id = q.user_id AND cr.transaction_type = q.transaction_type
  LEFT JOIN vr ON vr.user_id = q.user_id AND vr.vendor = q.vendor
)
SELECT file_name, line_no, transaction_id, user_id, round(raw, 6) AS score,
  CASE WHEN err IS NULL THEN CASE WHEN raw >= 65 THEN 'APPROVED' ELSE 'REJECTED' END END AS approval_status,
  err AS error
FROM sc
"""
