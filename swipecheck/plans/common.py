"""Inputs shared by the jobs: stored tables, profiles, parsed topics, the decision table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipecheck.operators import history as hist
from swipecheck.operators import messages as msg
from swipecheck.operators import profiles as prof
from swipecheck.schemas import CLICK_TOPIC, SHORT_TXN_TOPIC, TEXT_TOPIC
from swipecheck.session import materialize
from swipecheck.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "txn_history")


def profile_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user, category, vendor) aggregates of the history's profile rows."""
    return prof.profile_cells(hist.profile_rows(history(spark, base_dir)))


def scoring_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user purchases, total and rank maps from one pass over the history."""
    return prof.scoring_profiles_from_rows(hist.profile_rows(history(spark, base_dir)))


def parsed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.parse_requests(table(spark, base_dir, "request_messages"))


def valid_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_requests(spark, base_dir).where(F.col("error").isNull())


def decision_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision table: every decision message whose value is a JSON object.

    This is the batch form of the decision ingest stream; the stream appends
    exactly these rows, one micro-batch at a time.
    """
    return msg.parse_decisions(table(spark, base_dir, "decision_messages"))


def stored_decision_table(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of the decision table written once under the checkpoint root, for reports that read it twice.

    Reports with two branches (rows plus a total, or two filter lists) then scan
    stored Parquet instead of parsing the topic once per branch.
    """
    return materialize(decision_table(spark, base_dir).select(*columns), "decision-table")


def line_topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return table(spark, base_dir, "line_messages").where(F.col("topic") == topic)


def short_txn_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_topic(spark, base_dir, SHORT_TXN_TOPIC)


def click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_topic(spark, base_dir, CLICK_TOPIC)


def text_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_topic(spark, base_dir, TEXT_TOPIC)


# --- Reference SQL (DuckDB dialect) used to test the jobs above. ---
# Tables are views named as stored; each fragment is a list of WITH clauses.

# A plain amount, as in the Spark jobs.
AMOUNT_REGEX_SQL = r"'-?[0-9]{1,16}(\.[0-9]{1,2})?'"

# Current history rows and the profile rows built from them.
PROFILE_ROWS_SQL = f"""
cur AS (
  SELECT * FROM txn_history
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
),
prof AS (
  SELECT user_id, transaction_type, vendor, seq, CAST(amount AS DECIMAL(18,2)) AS a
  FROM cur
  WHERE user_id IS NOT NULL AND transaction_type IS NOT NULL AND vendor IS NOT NULL
    AND amount IS NOT NULL AND regexp_full_match(amount, {AMOUNT_REGEX_SQL})
),
cc AS (SELECT user_id, transaction_type, count(*) AS n, min(seq) AS f FROM prof GROUP BY ALL),
cr AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, f, transaction_type) AS r FROM cc),
vc AS (SELECT user_id, vendor, count(*) AS n, min(seq) AS f FROM prof GROUP BY ALL),
vr AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, f, vendor) AS r FROM vc),
ss AS (SELECT user_id, count(*) AS n, CAST(sum(a) AS DECIMAL(38,2)) AS s FROM prof GROUP BY user_id)
"""

# Request messages parsed into the 7 fields and an error.
PARSED_REQUESTS_SQL = f"""
rq_src AS (SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM request_messages),
rq_valid AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS jt FROM rq_src),
rq_obj AS (SELECT *, CASE WHEN regexp_matches(jt, '^[ \\t\\n\\r]*\\{{') AND json_type(jt) = 'OBJECT' THEN jt END AS j FROM rq_valid),
rq_fields AS (
  SELECT "partition", "offset", t AS raw_value, j IS NULL AS bad,
    json_extract_string(j, '$.transaction_id') AS transaction_id,
    json_extract_string(j, '$.user_id') AS user_id,
    json_extract_string(j, '$.card_number') AS card_number,
    json_extract_string(j, '$.amount') AS amount,
    json_extract_string(j, '$.description') AS description,
    json_extract_string(j, '$.transaction_type') AS transaction_type,
    json_extract_string(j, '$.vendor') AS vendor
  FROM rq_obj
),
parsed AS (
  SELECT "partition", "offset", transaction_id, user_id, card_number, amount, description, transaction_type, vendor,
    CASE WHEN bad THEN 'bad_json'
         WHEN user_id IS NULL OR amount IS NULL OR transaction_type IS NULL OR vendor IS NULL THEN 'missing_field'
         WHEN NOT regexp_full_match(amount, {AMOUNT_REGEX_SQL}) THEN 'bad_amount' END AS error,
    raw_value
  FROM rq_fields
)
"""

# The decision table: decision messages whose value is a JSON object.
DECISION_TABLE_SQL = """
dm_src AS (SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS t, "partition", "offset", "timestamp" FROM decision_messages),
dm_valid AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS jt FROM dm_src),
dm_obj AS (SELECT *, CASE WHEN regexp_matches(jt, '^[ \\t\\n\\r]*\\{') AND json_type(jt) = 'OBJECT' THEN jt END AS j FROM dm_valid),
decisions AS (
  SELECT "partition", "offset", "timestamp",
    json_extract_string(j, '$.transaction_id') AS transaction_id,
    json_extract_string(j, '$.user_id') AS user_id,
    json_extract_string(j, '$.card_number') AS card_number,
    json_extract_string(j, '$.amount') AS amount,
    json_extract_string(j, '$.description') AS description,
    json_extract_string(j, '$.transaction_type') AS transaction_type,
    json_extract_string(j, '$.vendor') AS vendor,
    json_extract_string(j, '$.approval_status') AS approval_status
  FROM dm_obj WHERE j IS NOT NULL
)
"""
