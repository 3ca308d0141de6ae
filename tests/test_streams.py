"""Streams equal their batch forms and resume from checkpoints without losing or repeating messages."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from swipecheck.plans import common, scoring_jobs, stream_jobs
from swipecheck.plans.common import PARSED_REQUESTS_SQL, PROFILE_ROWS_SQL
from swipecheck.schemas import DECISION_FIELDS, REQUEST_TOPIC, TXN_FIELDS
from swipecheck.sources.topics import stream_topic_files
from swipecheck.streaming import jobs
from swipecheck.streaming.sinks import read_batches
from tests.oracle import assert_same, rows_of


def split_topic(src: str, parts: int) -> str:
    """Copy a topic table into ``parts`` files ordered by offset, in a new folder."""
    folder = tempfile.mkdtemp(prefix="topic-")
    table = pq.read_table(src).sort_by([("offset", "ascending"), ("partition", "ascending")])
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def same_rows(a, b):
    assert rows_of(tuple(r) for r in a.collect()) == rows_of(tuple(r) for r in b.collect())


def test_screen_request_stream_equals_batch_decide(spark, sf001):
    stream = stream_jobs.screen_request_stream(spark, sf001)
    same_rows(stream, scoring_jobs.decide(spark, sf001).select(*stream.columns))


def test_ingest_decision_stream_equals_parse(spark, sf001):
    same_rows(stream_jobs.ingest_decision_stream(spark, sf001), common.decision_table(spark, sf001).select(*DECISION_FIELDS))


def test_click_stream_equals_parse(spark, sf001):
    from swipecheck.plans import message_jobs

    clicks = message_jobs.parse_clicks(spark, sf001).select("recordtime", "eventid", "url", "ip")
    same_rows(stream_jobs.ingest_click_stream(spark, sf001), clicks)


def test_status_counts_equal_batch(spark, sf001):
    table = common.decision_table(spark, sf001)
    want = table.groupBy("approval_status").agg(F.count(F.lit(1)).alias("decisions"), F.count_distinct("user_id").alias("users"))
    same_rows(stream_jobs.stream_status_counts(spark, sf001).select(*want.columns), want)


def test_word_counts_per_batch_sum_to_total(spark, sf001):
    from swipecheck.plans import message_jobs

    per_batch = stream_jobs.stream_word_counts(spark, sf001).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    same_rows(per_batch, message_jobs.word_counts(spark, sf001))


def test_restart_resumes_without_loss_or_repeats(spark, sf001):
    """Run on two of three files, add the third, run again from the checkpoint."""
    full = split_topic(os.path.join(sf001, "request_messages.parquet"), 3)
    live = tempfile.mkdtemp(prefix="live-")
    root = tempfile.mkdtemp(prefix="run-")
    files = sorted(os.listdir(full))
    def history():
        return common.history(spark, sf001)

    for i, name in enumerate(files):
        os.link(os.path.join(full, name), os.path.join(live, name))
        if i == 0:
            continue
        stream = stream_topic_files(spark, live, topics=[REQUEST_TOPIC], max_files_per_trigger=1)
        jobs.screen_requests(stream, history, root + "/decided", root + "/topic", root + "/checkpoint")
    got = read_batches(spark, root + "/decided").select("partition", "offset", *TXN_FIELDS, "score", "approval_status", "error")
    same_rows(got, scoring_jobs.decide(spark, sf001))
    batches = read_batches(spark, root + "/decided", keep_batch_id=True).select("batch_id").distinct().count()
    assert batches == 3


def test_stateful_decide_matches_growing_history(spark, sf01):
    """Each request is scored against history plus the user's earlier requests (brute force in DuckDB)."""
    got = stream_jobs.stateful_stream_decide(spark, sf01)
    sql = f"""
    WITH {PROFILE_ROWS_SQL}, {PARSED_REQUESTS_SQL},
    req AS (SELECT *, CAST(amount AS DECIMAL(18,2)) AS a FROM parsed WHERE error IS NULL),
    hrows AS (
      SELECT user_id, transaction_type, vendor, a, 0 AS phase, seq AS o1, 0 AS o2 FROM prof
      UNION ALL SELECT user_id, transaction_type, vendor, a, 1, "partition", "offset" FROM req
    ),
    pairs AS (
      SELECT r."partition", r."offset", h.transaction_type AS c, h.vendor AS v, h.a AS ha, h.phase, h.o1, h.o2
      FROM req r JOIN hrows h ON h.user_id = r.user_id
       AND (h.phase = 0 OR (h.o1, h.o2) < (r."partition", r."offset"))
    ),
    tot AS (SELECT "partition", "offset", count(*) AS n, sum(ha) AS s FROM pairs GROUP BY "partition", "offset"),
    cat AS (SELECT "partition", "offset", c, row_number() OVER (PARTITION BY "partition", "offset"
              ORDER BY count(*) DESC, min((phase, o1, o2)), c) AS r FROM pairs GROUP BY "partition", "offset", c),
    ven AS (SELECT "partition", "offset", v, row_number() OVER (PARTITION BY "partition", "offset"
              ORDER BY count(*) DESC, min((phase, o1, o2)), v) AS r FROM pairs GROUP BY "partition", "offset", v),
    sc AS (
      SELECT q."partition", q."offset", q.transaction_id, q.user_id,
        (CASE WHEN cat.r IS NOT NULL THEN 25 ELSE 0 END) + (CASE WHEN ven.r IS NOT NULL THEN 15 ELSE 0 END)
        + (CASE WHEN (tot.s > 0 AND q.a * tot.n < 2 * tot.s) OR (tot.s < 0 AND q.a * tot.n > 2 * tot.s) THEN 15 ELSE 0 END)
        + coalesce(28.0 / pow(1.25, cat.r - 1), 0) + coalesce(17.0 / pow(1.1, ven.r - 1), 0) AS raw
      FROM req q
      LEFT JOIN tot USING ("partition", "offset")
      LEFT JOIN cat ON cat."partition" = q."partition" AND cat."offset" = q."offset" AND cat.c = q.transaction_type
      LEFT JOIN ven ON ven."partition" = q."partition" AND ven."offset" = q."offset" AND ven.v = q.vendor
    )
    SELECT "partition", "offset", transaction_id, user_id, round(raw, 6) AS score,
      CASE WHEN raw >= 65 THEN 'APPROVED' ELSE 'REJECTED' END AS approval_status, NULL AS error FROM sc
    UNION ALL
    SELECT "partition", "offset", transaction_id, user_id, NULL, NULL, error FROM parsed WHERE error IS NOT NULL
    """
    assert_same(got.select("partition", "offset", "transaction_id", "user_id", "score", "approval_status", "error"), sql, sf01)


def test_inferred_ingest_matches_decision_table(spark, sf001):
    root = tempfile.mkdtemp(prefix="infer-")
    stream = stream_topic_files(spark, sf001, "decision_messages.parquet", max_files_per_trigger=1)
    jobs.ingest_inferred_json(stream, root + "/out", root + "/ck")
    got = spark.read.option("mergeSchema", True).parquet(root + "/out").select(*DECISION_FIELDS)
    same_rows(got, common.decision_table(spark, sf001).select(*DECISION_FIELDS))


def _resume_twice(spark, sf001, table: str, run):
    """Run ``run(folder, first)`` on the first half of a topic, then resume after the rest lands."""
    full = split_topic(os.path.join(sf001, table), 2)
    live = tempfile.mkdtemp(prefix="live-")
    for i, name in enumerate(sorted(os.listdir(full))):
        os.link(os.path.join(full, name), os.path.join(live, name))
        run(live, i == 0)


def test_decision_ingest_resumes(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    table = "resume_decisions"
    spark.sql(f"DROP TABLE IF EXISTS {table}")

    def run(folder, first):
        stream = stream_topic_files(spark, folder, max_files_per_trigger=1)
        jobs.ingest_decisions(stream, table, root + "/table", root + "/q", root + "/ck")

    _resume_twice(spark, sf001, "decision_messages.parquet", run)
    same_rows(spark.table(table).select(*DECISION_FIELDS), common.decision_table(spark, sf001).select(*DECISION_FIELDS))


def test_status_counts_resume(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")

    def run(folder, first):
        stream = stream_topic_files(spark, folder, max_files_per_trigger=1)
        jobs.running_status_counts(stream, root + "/updates", root + "/ck")

    _resume_twice(spark, sf001, "decision_messages.parquet", run)
    got = jobs.status_counts_from_updates(read_batches(spark, root + "/updates", keep_batch_id=True))
    table = common.decision_table(spark, sf001)
    want = table.groupBy("approval_status").agg(F.count(F.lit(1)).alias("decisions"), F.count_distinct("user_id").alias("users"))
    same_rows(got.select(*want.columns), want)


def test_click_table_resumes(spark, sf001):
    from swipecheck.plans import message_jobs

    root = tempfile.mkdtemp(prefix="run-")

    def run(folder, first):
        stream = stream_topic_files(spark, folder, topics=["clicks"], max_files_per_trigger=1)
        jobs.ingest_text_table(stream, "resume_clicks", root + "/table", root + "/ck", recreate=first)

    _resume_twice(spark, sf001, "line_messages.parquet", run)
    clicks = message_jobs.parse_clicks(spark, sf001).select("recordtime", "eventid", "url", "ip")
    same_rows(spark.table("resume_clicks").select("recordtime", "eventid", "url", "ip"), clicks)


def _as_folders(spark, base: str) -> str:
    """The tables under ``base`` again, each message table split into three files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(base):
        if name.endswith("_messages.parquet"):
            spark.read.parquet(os.path.join(base, name)).repartition(3).write.parquet(os.path.join(folder, name))
        else:
            os.symlink(os.path.join(base, name), os.path.join(folder, name))
    return folder


def test_streams_read_tables_of_several_files(spark, sf001):
    split = _as_folders(spark, sf001)
    for job in (
        stream_jobs.ingest_decision_stream, stream_jobs.ingest_click_stream, stream_jobs.ingest_short_txn_overwrite,
        stream_jobs.screen_request_stream, stream_jobs.stream_word_counts, stream_jobs.stream_batch_stats,
        stream_jobs.stream_status_counts,
    ):
        same_rows(job(spark, split), job(spark, sf001))
    assert stream_jobs.stateful_stream_decide(spark, split).count() == stream_jobs.stateful_stream_decide(spark, sf001).count()
    same_rows(*(stream_jobs.stream_dedupe_requests(spark, base).select("key", "value") for base in (split, sf001)))


def test_decisions_stay_visible_to_a_new_driver(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")

    def run(folder, first):
        if not first:
            spark.sql("DROP TABLE restarted")  # what a driver without a lasting catalog knows
        stream = stream_topic_files(spark, folder, topics=["txn-decisions"], max_files_per_trigger=1)
        jobs.ingest_decisions(stream, "restarted", root + "/table", root + "/bad", root + "/ck")

    _resume_twice(spark, sf001, "decision_messages.parquet", run)
    same_rows(spark.table("restarted").select(*DECISION_FIELDS), common.decision_table(spark, sf001).select(*DECISION_FIELDS))
