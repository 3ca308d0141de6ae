"""Jobs over the message topics and trigger envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipecheck.functions.amounts import amount_value
from swipecheck.operators import deliveries as dlv
from swipecheck.operators import messages as msg
from swipecheck.operators import reports, scoring
from swipecheck.operators.approx import top_vendors
from swipecheck.plans import common
from swipecheck.plans.scoring_jobs import publish_decisions
from swipecheck.schemas import CLICK_TOPIC, DECISION_TOPIC, REQUEST_TOPIC, SHORT_TXN_TOPIC, TEXT_TOPIC, TXN_FIELDS
from swipecheck.session import materialize, scratch_path
from swipecheck.sources import topics

ALL_TOPICS = [REQUEST_TOPIC, DECISION_TOPIC, SHORT_TXN_TOPIC, CLICK_TOPIC, TEXT_TOPIC]


def message_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.message_values(common.table(spark, base_dir, "line_messages"))


def parse_request_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests as fields; the stored table behind the result keeps the original text of those that are not JSON."""
    raw = F.when(F.col("error") == "bad_json", F.col("raw_value"))
    return materialize(common.parsed_requests(spark, base_dir).withColumn("raw_value", raw), "parsed_requests").drop("raw_value")


def quarantine_bad_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the requests that cannot be decided to their own table and return it."""
    out = scratch_path(spark, "quarantined_requests")
    msg.quarantine_requests(common.parsed_requests(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def preview_batch(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return reports.preview(common.parsed_requests(spark, base_dir).drop("raw_value"), n)


def encode_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.encode_envelopes(common.valid_requests(spark, base_dir))


def unwrap_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.unwrap_envelopes(encode_envelopes(spark, base_dir))


def json_to_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.json_to_delimited(common.table(spark, base_dir, "decision_messages"))


def infer_decision_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.infer_object_schema(common.table(spark, base_dir, "decision_messages"))


def parse_short_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.parse_short_txns(common.short_txn_messages(spark, base_dir))


def parse_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.parse_clicks(common.click_messages(spark, base_dir))


def format_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = msg.parse_short_txns(common.short_txn_messages(spark, base_dir), keep=["partition", "offset", "key"])
    return msg.format_delimited(parsed)


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.word_counts(common.text_messages(spark, base_dir))


def dedupe_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.dedupe_messages(common.table(spark, base_dir, "request_messages"))


def read_topics(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> DataFrame:
    """Messages of the listed topics across the three message tables, as stored."""
    sources = [common.table(spark, base_dir, t) for t in ("request_messages", "decision_messages", "line_messages")]
    return topics.read_topics(sources, names if names is not None else ALL_TOPICS)


def flatten_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records carried by trigger envelopes; envelopes that are not JSON are set aside in a table of their own."""
    flat = materialize(dlv.flatten_with_envelope_flags(common.table(spark, base_dir, "delivery_events")), "flat-envelopes")
    dlv.envelope_errors(flat).write.parquet(scratch_path(spark, "bad_envelopes"))
    return dlv.carried_records(flat)


def decode_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return dlv.decode_payloads(flatten_deliveries(spark, base_dir))


def screen_delivery_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide every request carried by trigger envelopes and publish the decisions.

    Envelopes that are not JSON are written to a flagged table; decisions go to
    a file-backed decision topic.  Returns one row per carried record.
    """
    events = common.table(spark, base_dir, "delivery_events")
    out = scratch_path(spark, "screen_delivery_events")
    decided = scoring.decide(dlv.delivered_requests(events), common.scoring_profiles(spark, base_dir))
    decided.write.mode("overwrite").parquet(out + "/decided")
    result = spark.read.parquet(out + "/decided")
    is_envelope = F.col("error") == "bad_envelope"
    result.where(is_envelope).select("event_id", "error").write.mode("overwrite").parquet(out + "/bad_envelopes")
    records = result.where(~F.coalesce(is_envelope, F.lit(False)))
    publish_decisions(records, out + "/decision_topic")
    return records.select(*dlv.RECORD_KEY, *TXN_FIELDS, "score", "approval_status", "error")


def request_velocity(spark: SparkSession, base_dir: str, window: str = "1 hour") -> DataFrame:
    """Scoring requests per user and hour of producer time, with their amount total.

    Bursts of requests from one user in a short span are a common fraud sign.
    One row per (user_id, window) for requests with a user and a plain amount;
    redeliveries count again, as the scorer sees them.  The aggregation is
    partial map-side, so a busy user collapses before the shuffle.
    """
    msgs = common.table(spark, base_dir, "request_messages")
    parsed = msg.parse_requests(msgs, keep=["partition", "offset", "timestamp"])
    rows = parsed.where(F.col("error").isNull())
    return rows.groupBy("user_id", F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(amount_value("amount")).cast("decimal(38,2)").alias("total_amount"),
    ).select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "total_amount")


def approx_top_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_vendors(common.parsed_requests(spark, base_dir))


# --- Reference SQL (DuckDB) for the jobs above, used by the tests. ---

MESSAGE_VALUES_SQL = """
SELECT topic, "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS value_text FROM line_messages
"""

PARSE_REQUEST_JSON_SQL = f"""
WITH {common.PARSED_REQUESTS_SQL}
SELECT "partition", "offset", transaction_id, user_id, card_number, amount, description, transaction_type, vendor, error
FROM parsed
"""

QUARANTINE_BAD_REQUESTS_SQL = f"""
WITH {common.PARSED_REQUESTS_SQL}
SELECT "partition", "offset", error, raw_value FROM parsed WHERE error IS NOT NULL
"""

UNWRAP_ENVELOPES_SQL = f"""
WITH {common.PARSED_REQUESTS_SQL}
SELECT "partition", "offset", 0 AS record_pos, transaction_id, user_id, card_number, amount, description,
  transaction_type, vendor
FROM parsed WHERE error IS NULL
"""

PREVIEW_BATCH_SQL = f"""
WITH {common.PARSED_REQUESTS_SQL}
SELECT row_number() OVER (ORDER BY "partition", "offset") AS position, "partition", "offset", transaction_id, user_id,
  card_number, amount, description, transaction_type, vendor, error
FROM parsed ORDER BY "partition", "offset" LIMIT 20
"""

_SPLIT_SQL = """
SELECT "partition", "offset", string_split(decode(value), ',') AS p FROM line_messages
WHERE topic = '{topic}' AND value IS NOT NULL
"""

PARSE_SHORT_TXNS_SQL = f"""
WITH s AS ({_SPLIT_SQL.format(topic="short-txns")})
SELECT "partition", "offset", p[1] AS transaction_id, p[2] AS user_id, p[3] AS card_number, p[4] AS amount,
  CASE WHEN len(p) < 4 THEN 'short_line' END AS error
FROM s
"""

PARSE_CLICKS_SQL = f"""
WITH s AS ({_SPLIT_SQL.format(topic="clicks")})
SELECT "partition", "offset", p[1] AS recordtime, p[2] AS eventid, p[3] AS url, p[4] AS ip,
  CASE WHEN len(p) < 4 THEN 'short_line' END AS error
FROM s
"""

FORMAT_DELIMITED_SQL = f"""
WITH s AS ({_SPLIT_SQL.format(topic="short-txns")}),
k AS (SELECT "partition", "offset", key FROM line_messages WHERE topic = 'short-txns')
SELECT s."partition", s."offset", k.key,
  concat_ws(',', coalesce(p[1], ''), coalesce(p[2], ''), coalesce(p[3], ''), coalesce(p[4], '')) AS value
FROM s JOIN k USING ("partition", "offset")
"""

WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(decode(value), ' ')) AS word FROM line_messages
      WHERE topic = 'text-lines' AND value IS NOT NULL)
GROUP BY word
"""

DEDUPE_MESSAGES_SQL = """
SELECT arg_min("partition", ("partition", "offset")) AS "partition", arg_min("offset", ("partition", "offset")) AS "offset",
  key, value, arg_min("timestamp", ("partition", "offset")) AS "timestamp", count(*) AS copies
FROM request_messages WHERE value IS NOT NULL GROUP BY key, value
"""

READ_TOPICS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM request_messages
UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM decision_messages
UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp" FROM line_messages
"""

FLATTEN_DELIVERIES_SQL = """
WITH v AS (SELECT event_id, CASE WHEN json_valid(body) THEN body END AS jb FROM delivery_events),
o AS (SELECT event_id, CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.records') = 'OBJECT' THEN jb END AS j FROM v)
SELECT o.event_id, r.key AS record_key, CAST(e.key AS INTEGER) AS record_pos,
  json_extract_string(e.value, '$.key') AS key_b64, json_extract_string(e.value, '$.value') AS value_b64
FROM o, json_each(o.j, '$.records') AS r, json_each(r.value) AS e
WHERE o.j IS NOT NULL AND r.type = 'ARRAY'
"""

DECODE_PAYLOADS_SQL = f"""
WITH f AS ({FLATTEN_DELIVERIES_SQL}),
b AS (
  SELECT event_id, record_key, record_pos,
    CASE WHEN regexp_full_match(value_b64, '(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
         THEN from_base64(value_b64) END AS raw
  FROM f
),
t AS (SELECT *, try(decode(raw)) AS payload FROM b)
SELECT event_id, record_key, record_pos, payload, CASE WHEN payload IS NULL THEN 'bad_payload' END AS error
FROM t
"""


# Requests carried by envelopes, parsed and scored as request messages are.
SCREEN_DELIVERY_EVENTS_SQL = f"""
WITH {common.PROFILE_ROWS_SQL},
dp AS ({DECODE_PAYLOADS_SQL}),
rq_valid AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jt FROM dp),
rq_obj AS (SELECT *, CASE WHEN regexp_matches(jt, '^[ \\t\\n\\r]*\\{{') AND json_type(jt) = 'OBJECT' THEN jt END AS j FROM rq_valid),
f AS (
  SELECT event_id, record_key, record_pos, error AS decode_error, j IS NULL AS bad,
    json_extract_string(j, '$.transaction_id') AS transaction_id, json_extract_string(j, '$.user_id') AS user_id,
    json_extract_string(j, '$.card_number') AS card_number, json_extract_string(j, '$.amount') AS amount,
    json_extract_string(j, '$.description') AS description, json_extract_string(j, '$.transaction_type') AS transaction_type,
    json_extract_string(j, '$.vendor') AS vendor
  FROM rq_obj
),
q AS (
  SELECT *, CASE WHEN decode_error IS NOT NULL THEN decode_error WHEN bad THEN 'bad_json'
    WHEN user_id IS NULL OR amount IS NULL OR transaction_type IS NULL OR vendor IS NULL THEN 'missing_field'
    WHEN NOT regexp_full_match(amount, {common.AMOUNT_REGEX_SQL}) THEN 'bad_amount' END AS error
  FROM f
),
sc AS (
  SELECT q.*, CASE WHEN q.error IS NULL THEN
      (CASE WHEN cr.r IS NOT NULL THEN 25 ELSE 0 END) + (CASE WHEN vr.r IS NOT NULL THEN 15 ELSE 0 END)
      + (CASE WHEN (ss.s > 0 AND CAST(q.amount AS DECIMAL(18,2)) * ss.n < 2 * ss.s)
               OR (ss.s < 0 AND CAST(q.amount AS DECIMAL(18,2)) * ss.n > 2 * ss.s) THEN 15 ELSE 0 END)
      + coalesce(28.0 / pow(1.25, cr.r - 1), 0) + coalesce(17.0 / pow(1.1, vr.r - 1), 0) END AS raw
  FROM q
  LEFT JOIN ss ON ss.user_id = q.user_id
  LEFT JOIN cr ON cr.user_id = q.user_id AND cr.transaction_type = q.transaction_type
  LEFT JOIN vr ON vr.user_id = q.user_id AND vr.vendor = q.vendor
)
SELECT event_id, record_key, record_pos, transaction_id, user_id, card_number, amount, description, transaction_type,
  vendor, round(raw, 6) AS score,
  CASE WHEN error IS NULL THEN CASE WHEN raw >= 65 THEN 'APPROVED' ELSE 'REJECTED' END END AS approval_status, error
FROM sc
"""

REQUEST_VELOCITY_SQL = f"""
WITH {common.PARSED_REQUESTS_SQL},
t AS (SELECT "partition", "offset", "timestamp" FROM request_messages)
SELECT p.user_id, time_bucket(INTERVAL 1 HOUR, t."timestamp") AS window_start,
  time_bucket(INTERVAL 1 HOUR, t."timestamp") + INTERVAL 1 HOUR AS window_end,
  count(*) AS requests, CAST(sum(CAST(p.amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_amount
FROM parsed p JOIN t USING ("partition", "offset")
WHERE p.error IS NULL
GROUP BY ALL
"""
