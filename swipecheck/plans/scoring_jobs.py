"""Scoring jobs: profiles, ranks, points, scores and decisions over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipecheck.operators import history as hist
from swipecheck.operators import livehistory, pointintime
from swipecheck.operators import messages as msg
from swipecheck.operators import profiles as prof
from swipecheck.operators import reports, scoring
from swipecheck.plans import common
from swipecheck.schemas import DECISION_TOPIC, TXN_FIELDS
from swipecheck.session import dropping_intermediates, scratch_path
from swipecheck.sources.topics import write_topic_files


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row's amount as an exact decimal, with a validity flag."""
    return hist.parse_amounts(common.history(spark, base_dir))


def user_history(spark: SparkSession, base_dir: str, user: str = "900") -> DataFrame:
    """One user's stored rows, any status; the filter reaches the Parquet scan."""
    return (
        common.history(spark, base_dir)
        .where(F.col("user_id") == user)
        .select("seq", "transaction_id", "user_id", "transaction_type", "vendor", "amount", "approval_status")
    )


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.user_profiles(hist.profile_rows(common.history(spark, base_dir)))


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.category_counts(common.profile_cells(spark, base_dir))


def vendor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.vendor_counts(common.profile_cells(spark, base_dir))


def spend_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.spend_stats(common.profile_cells(spark, base_dir))


def category_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.category_ranks(common.profile_cells(spark, base_dir))


def vendor_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.vendor_ranks(common.profile_cells(spark, base_dir))


def _attached(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.attach_profile(common.valid_requests(spark, base_dir), common.scoring_profiles(spark, base_dir))


def attach_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _attached(spark, base_dir).select(
        "partition", "offset", "user_id", "transaction_type", "vendor", "amount",
        "purchases", "total_amount", "category_rank", "vendor_rank",
    )


def category_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    r = F.col("category_rank")
    return _attached(spark, base_dir).select(
        "partition", "offset", r.isNotNull().alias("seen"),
        scoring.seen_points(r, scoring.DEFAULT_RULES.category_seen_points).alias("category_points"),
    )


def vendor_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    r = F.col("vendor_rank")
    return _attached(spark, base_dir).select(
        "partition", "offset", r.isNotNull().alias("seen"),
        scoring.seen_points(r, scoring.DEFAULT_RULES.vendor_seen_points).alias("vendor_points"),
    )


def amount_points(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = scoring.amount_points(F.col("amount"), F.col("purchases"), F.col("total_amount"))
    return _attached(spark, base_dir).select("partition", "offset", pts.alias("amount_points"))


def category_rank_points(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = F.round(scoring.category_rank_points(F.col("category_rank")), 6)
    return _attached(spark, base_dir).select("partition", "offset", pts.alias("category_rank_points"))


def vendor_rank_points(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = F.round(scoring.vendor_rank_points(F.col("vendor_rank")), 6)
    return _attached(spark, base_dir).select("partition", "offset", pts.alias("vendor_rank_points"))


def decided_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request message decided against the fixed stored history."""
    parsed = common.parsed_requests(spark, base_dir).drop("raw_value")
    return scoring.decide(parsed, common.scoring_profiles(spark, base_dir))


def confidence_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return decided_requests(spark, base_dir).select("partition", "offset", "user_id", "score", "error")


def decide(spark: SparkSession, base_dir: str) -> DataFrame:
    return decided_requests(spark, base_dir).select(
        "partition", "offset", *TXN_FIELDS, "score", "approval_status", "error"
    )


def decision_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.decision_records(decided_requests(spark, base_dir))


def user_decision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: requests, approved, rejected, unscorable and mean score."""
    return decided_requests(spark, base_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("approval_status") == "APPROVED").alias("approved"),
        F.count_if(F.col("approval_status") == "REJECTED").alias("rejected"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.avg("score").alias("mean_score"),
    )


def category_approval_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval rate of decided requests per (category, vendor)."""
    return (
        decided_requests(spark, base_dir)
        .where(F.col("error").isNull())
        .groupBy("transaction_type", "vendor")
        .agg(
            F.count(F.lit(1)).alias("decided"),
            F.count_if(F.col("approval_status") == "APPROVED").alias("approved"),
        )
        .withColumn("approval_rate", (F.col("approved") / F.col("decided")).cast("double"))
    )


def backfill_decisions(spark: SparkSession, base_dir: str, bucket_hours: int = 1) -> DataFrame:
    """Decide every stored transaction against its user's earlier rows; write and return the decisions.

    ``bucket_hours`` sets the time span one window task covers for one user.
    """
    out = scratch_path(spark, "backfill_decisions")
    bucket = pointintime.hour_bucket(hours=bucket_hours)
    with dropping_intermediates(spark):
        pointintime.decide_point_in_time(common.history(spark, base_dir), bucket=bucket).write.parquet(out)
    return spark.read.parquet(out)


def threshold_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every approval threshold would have decided the stored transactions, against their recorded status."""
    out = scratch_path(spark, "threshold_backtest")
    # A row without an id is in its user's history, but no decision was recorded for it.
    recorded = F.when(F.col("transaction_id").isNotNull(), F.col("approval_status"))
    history = common.history(spark, base_dir).withColumn("recorded", recorded)
    with dropping_intermediates(spark):
        decided = pointintime.decide_point_in_time(history, digits=None, keep=["recorded"]).where("error is null")
        reports.threshold_backtest(decided.select("score", F.col("recorded").alias("approval_status"))).write.parquet(out)
    return spark.read.parquet(out)


def publish_decisions(decided: DataFrame, topic_folder: str) -> None:
    """Write one 8-field JSON decision per decided row to a file-backed decision topic."""
    records = scoring.decision_records(decided).select(
        "key", "value", F.lit(DECISION_TOPIC).alias("topic")
    )
    write_topic_files(records, topic_folder)


def screen_with_live_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide every request against the stored history and all decisions published before the request."""
    requests = msg.parse_requests(common.table(spark, base_dir, "request_messages"), ["partition", "offset", "timestamp"])
    decisions = msg.parse_decisions(common.table(spark, base_dir, "decision_messages"), ["partition", "offset", "timestamp"])
    return livehistory.decide_with_live_history(requests, common.history(spark, base_dir), decisions)


# --- Reference SQL (DuckDB) for the jobs above, used by the tests. ---

SPEND_STATS_SQL = f"""
WITH {common.PROFILE_ROWS_SQL}
SELECT user_id, n AS purchases, s AS total_amount, CAST(s AS DOUBLE) / n AS mean_amount FROM ss
"""

CATEGORY_COUNTS_SQL = f"""
WITH {common.PROFILE_ROWS_SQL}
SELECT user_id, transaction_type, n AS purchases, f AS first_seq FROM cc
"""

VENDOR_COUNTS_SQL = f"""
WITH {common.PROFILE_ROWS_SQL}
SELECT user_id, vendor, n AS purchases, f AS first_seq FROM vc
"""

CATEGORY_RANKS_SQL = f"""
WITH {common.PROFILE_ROWS_SQL}
SELECT user_id, transaction_type, n AS purchases, CAST(r AS INTEGER) AS rank FROM cr
"""

VENDOR_RANKS_SQL = f"""
WITH {common.PROFILE_ROWS_SQL}
SELECT user_id, vendor, n AS purchases, CAST(r AS INTEGER) AS rank FROM vr
"""

USER_HISTORY_SQL = """
SELECT seq, transaction_id, user_id, transaction_type, vendor, amount, approval_status
FROM txn_history WHERE user_id = '900'
"""

PARSE_AMOUNTS_SQL = f"""
SELECT seq, transaction_id, amount,
  CASE WHEN regexp_full_match(amount, {common.AMOUNT_REGEX_SQL}) THEN CAST(amount AS DECIMAL(18,2)) END AS amount_value,
  coalesce(regexp_full_match(amount, {common.AMOUNT_REGEX_SQL}), false) AS amount_ok
FROM txn_history
"""

# Requests with their user's profile columns and raw score.
_SCORED_REQUESTS_SQL = f"""
WITH {common.PROFILE_ROWS_SQL}, {common.PARSED_REQUESTS_SQL},
att AS (
  SELECT q.*, coalesce(ss.n, 0) AS purchases, coalesce(ss.s, 0) AS total_amount,
    CAST(cr.r AS INTEGER) AS category_rank, CAST(vr.r AS INTEGER) AS vendor_rank
  FROM parsed q
  LEFT JOIN ss ON ss.user_id = q.user_id
  LEFT JOIN cr ON cr.user_id = q.user_id AND cr.transaction_type = q.transaction_type
  LEFT JOIN vr ON vr.user_id = q.user_id AND vr.vendor = q.vendor
),
scored AS (
  SELECT *,
    CASE WHEN error IS NULL THEN
      (CASE WHEN category_rank IS NOT NULL THEN 25 ELSE 0 END)
      + (CASE WHEN vendor_rank IS NOT NULL THEN 15 ELSE 0 END)
      + (CASE WHEN (total_amount > 0 AND CAST(amount AS DECIMAL(18,2)) * purchases < 2 * total_amount)
               OR (total_amount < 0 AND CAST(amount AS DECIMAL(18,2)) * purchases > 2 * total_amount) THEN 15 ELSE 0 END)
      + coalesce(28.0 / pow(1.25, category_rank - 1), 0)
      + coalesce(17.0 / pow(1.1, vendor_rank - 1), 0)
    END AS raw
  FROM att
)
"""

DECIDE_SQL = _SCORED_REQUESTS_SQL + """
SELECT "partition", "offset", transaction_id, user_id, card_number, amount, description, transaction_type, vendor,
  round(raw, 6) AS score,
  CASE WHEN error IS NULL THEN CASE WHEN raw >= 65 THEN 'APPROVED' ELSE 'REJECTED' END END AS approval_status,
  error
FROM scored
"""

CONFIDENCE_SCORE_SQL = _SCORED_REQUESTS_SQL + """
SELECT "partition", "offset", user_id, round(raw, 6) AS score, error FROM scored
"""

ATTACH_PROFILE_SQL = _SCORED_REQUESTS_SQL + """
SELECT "partition", "offset", user_id, transaction_type, vendor, amount, purchases, total_amount, category_rank, vendor_rank
FROM att WHERE error IS NULL
"""

USER_DECISION_SUMMARY_SQL = _SCORED_REQUESTS_SQL + """
SELECT user_id, count(*) AS requests,
  count(*) FILTER (WHERE error IS NULL AND raw >= 65) AS approved,
  count(*) FILTER (WHERE error IS NULL AND raw < 65) AS rejected,
  count(*) FILTER (WHERE error IS NOT NULL) AS errors,
  avg(round(raw, 6)) AS mean_score
FROM scored GROUP BY user_id
"""

CATEGORY_APPROVAL_RATES_SQL = _SCORED_REQUESTS_SQL + """
SELECT transaction_type, vendor, count(*) AS decided, count(*) FILTER (WHERE raw >= 65) AS approved,
  CAST(count(*) FILTER (WHERE raw >= 65) AS DOUBLE) / count(*) AS approval_rate
FROM scored WHERE error IS NULL GROUP BY ALL
"""

# Brute force: every row against all earlier valid rows of its user.
_POINT_IN_TIME_SQL = f"""
WITH cur AS (
  SELECT * FROM txn_history
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
),
rows AS (
  SELECT transaction_id, user_id, seq, transaction_type, vendor, amount,
    CASE WHEN user_id IS NULL OR amount IS NULL OR transaction_type IS NULL OR vendor IS NULL THEN 'missing_field'
         WHEN NOT regexp_full_match(amount, {common.AMOUNT_REGEX_SQL}) THEN 'bad_amount' END AS error
  FROM cur
),
good AS (SELECT *, CAST(amount AS DECIMAL(18,2)) AS a FROM rows WHERE error IS NULL),
pairs AS (
  SELECT t.transaction_id, h.transaction_type AS c, h.vendor AS v, h.seq AS hs, h.a AS ha
  FROM good t JOIN good h ON h.user_id = t.user_id AND h.seq < t.seq
),
tot AS (SELECT transaction_id, count(*) AS n, sum(ha) AS s FROM pairs GROUP BY transaction_id),
cat AS (
  SELECT transaction_id, c, row_number() OVER (PARTITION BY transaction_id ORDER BY count(*) DESC, min(hs), c) AS r
  FROM pairs GROUP BY transaction_id, c
),
ven AS (
  SELECT transaction_id, v, row_number() OVER (PARTITION BY transaction_id ORDER BY count(*) DESC, min(hs), v) AS r
  FROM pairs GROUP BY transaction_id, v
),
scored AS (
  SELECT g.transaction_id, g.user_id, g.seq,
    (CASE WHEN cat.r IS NOT NULL THEN 25 ELSE 0 END)
    + (CASE WHEN ven.r IS NOT NULL THEN 15 ELSE 0 END)
    + (CASE WHEN (tot.s > 0 AND g.a * tot.n < 2 * tot.s) OR (tot.s < 0 AND g.a * tot.n > 2 * tot.s) THEN 15 ELSE 0 END)
    + coalesce(28.0 / pow(1.25, cat.r - 1), 0) + coalesce(17.0 / pow(1.1, ven.r - 1), 0) AS raw
  FROM good g
  LEFT JOIN tot ON tot.transaction_id = g.transaction_id
  LEFT JOIN cat ON cat.transaction_id = g.transaction_id AND cat.c = g.transaction_type
  LEFT JOIN ven ON ven.transaction_id = g.transaction_id AND ven.v = g.vendor
)
"""

BACKFILL_DECISIONS_SQL = _POINT_IN_TIME_SQL + """
SELECT transaction_id, user_id, seq, round(raw, 6) AS score,
  CASE WHEN raw >= 65 THEN 'APPROVED' ELSE 'REJECTED' END AS approval_status, CAST(NULL AS VARCHAR) AS error
FROM scored
UNION ALL
SELECT transaction_id, user_id, seq, NULL, NULL, error FROM rows WHERE error IS NOT NULL
"""

THRESHOLD_BACKTEST_SQL = _POINT_IN_TIME_SQL + """,
known AS (
  SELECT raw, approval_status = 'APPROVED' AS ok FROM scored JOIN cur USING (transaction_id)
  WHERE approval_status IN ('APPROVED', 'REJECTED')
)
SELECT CAST(t AS INTEGER) AS threshold,
  count(*) FILTER (WHERE raw >= t AND ok) AS still_approved, count(*) FILTER (WHERE raw < t AND NOT ok) AS still_rejected,
  count(*) FILTER (WHERE raw >= t AND NOT ok) AS newly_approved, count(*) FILTER (WHERE raw < t AND ok) AS newly_rejected
FROM range(101) r(t) LEFT JOIN known ON true GROUP BY t
"""


# Every request with all versions of its user's transactions that it can see; the last written one counts.
SCREEN_WITH_LIVE_HISTORY_SQL = f"""
WITH {common.PARSED_REQUESTS_SQL}, {common.DECISION_TABLE_SQL},
req AS (SELECT p.*, m."timestamp" AS at FROM parsed p JOIN request_messages m USING ("partition", "offset")),
versions AS (
  SELECT transaction_id, user_id, transaction_type, vendor, amount, NULL AS at, 0 AS w0, seq AS w1, 0 AS w2, 0 AS w3 FROM txn_history
  UNION ALL
  SELECT transaction_id, user_id, transaction_type, vendor, amount, "timestamp", 1, epoch_us("timestamp"), "partition", "offset"
  FROM decisions WHERE transaction_id IS NOT NULL
),
owned AS (SELECT DISTINCT user_id, transaction_id FROM versions),
seen AS (
  SELECT r."partition" AS rp, r."offset" AS ro, r.user_id AS ru, v.* FROM req r
  JOIN owned o ON o.user_id = r.user_id JOIN versions v ON v.transaction_id = o.transaction_id AND (v.at IS NULL OR v.at < r.at)
  WHERE r.error IS NULL
  QUALIFY row_number() OVER (PARTITION BY r."partition", r."offset", v.transaction_id ORDER BY w0 DESC, w1 DESC, w2 DESC, w3 DESC) = 1
),
prof AS (
  SELECT *, CAST(amount AS DECIMAL(18,2)) AS a, row_number() OVER (ORDER BY w0, w1, w2, w3) AS w FROM seen
  WHERE user_id = ru AND transaction_type IS NOT NULL AND vendor IS NOT NULL AND regexp_full_match(amount, {common.AMOUNT_REGEX_SQL})
),
ss AS (SELECT rp, ro, count(*) AS n, sum(a) AS s FROM prof GROUP BY ALL),
cr AS (SELECT rp, ro, transaction_type, row_number() OVER (PARTITION BY rp, ro ORDER BY count(*) DESC, min(w)) AS r FROM prof GROUP BY rp, ro, transaction_type),
vr AS (SELECT rp, ro, vendor, row_number() OVER (PARTITION BY rp, ro ORDER BY count(*) DESC, min(w)) AS r FROM prof GROUP BY rp, ro, vendor),
sc AS (
  SELECT q.*, CASE WHEN error IS NULL THEN
      (CASE WHEN cr.r IS NOT NULL THEN 25 ELSE 0 END) + (CASE WHEN vr.r IS NOT NULL THEN 15 ELSE 0 END)
      + (CASE WHEN (s > 0 AND CAST(q.amount AS DECIMAL(18,2)) * n < 2 * s) OR (s < 0 AND CAST(q.amount AS DECIMAL(18,2)) * n > 2 * s) THEN 15 ELSE 0 END)
      + coalesce(28.0 / pow(1.25, cr.r - 1), 0) + coalesce(17.0 / pow(1.1, vr.r - 1), 0) END AS raw
  FROM req q LEFT JOIN ss ON ss.rp = q."partition" AND ss.ro = q."offset"
  LEFT JOIN cr ON cr.rp = q."partition" AND cr.ro = q."offset" AND cr.transaction_type = q.transaction_type
  LEFT JOIN vr ON vr.rp = q."partition" AND vr.ro = q."offset" AND vr.vendor = q.vendor
)
SELECT "partition", "offset", transaction_id, user_id, round(raw, 6) AS score,
  CASE WHEN error IS NULL THEN CASE WHEN raw >= 65 THEN 'APPROVED' ELSE 'REJECTED' END END AS approval_status, error
FROM sc
"""
