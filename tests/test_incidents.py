"""Incidents of rejected transactions against reference SQL, in any chunks and micro-batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swipecheck.operators.incidents import rejection_incidents
from swipecheck.plans import common, stream_jobs
from swipecheck.schemas import DECISION_TOPIC
from swipecheck.session import scratch_path
from swipecheck.sources.topics import stream_topic_files
from swipecheck.streaming.incident_store import IncidentStore, track_incidents
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_whole_topic(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(stream_jobs.track_rejection_incidents(spark, base), stream_jobs.TRACK_REJECTION_INCIDENTS_SQL, base)


def test_micro_batches_in_any_order(spark, sf01):
    root = scratch_path(spark, "decisions")
    messages = common.table(spark, sf01, "decision_messages")
    for part in (2, 0, 1, 1):
        messages.where(F.crc32(F.col("offset").cast("string")) % 3 == part).coalesce(1).write.mode("append").parquet(root + "/topic")
        store = IncidentStore(spark, root + "/store", buckets=4)
        stream = stream_topic_files(spark, root + "/topic", topics=[DECISION_TOPIC], max_files_per_trigger=1)
        track_incidents(stream, store, root + "/checkpoint")
    assert_same(store.incidents(), stream_jobs.TRACK_REJECTION_INCIDENTS_SQL, sf01)


@pytest.mark.parametrize("chunk_rows", [1, 2, 100])
def test_gaps_across_chunks(spark, chunk_rows):
    """Made-up rejections at these minutes; the gap is ten minutes, and exactly ten still belong together."""
    minutes = {"a": [0, 10, 20, 31, 31], "b": [35], "c": [0, 11]}
    rows = [(f"{u}{i}", u, "1.50" if i else "x", f"v{i % 2}", "REJECTED", dt.datetime(2026, 1, 1, 0, m)) for u, ms in minutes.items() for i, m in enumerate(ms)]
    rows += [("z", "a", "9", "v", "APPROVED", dt.datetime(2026, 1, 1, 0, 25)), ("y", None, "9", "v", "REJECTED", dt.datetime(2026, 1, 1))]
    table = spark.createDataFrame(rows, "transaction_id string, user_id string, amount string, vendor string, approval_status string, timestamp timestamp")
    found = rejection_incidents(table, "10 minutes", chunk_rows).orderBy("user_id", "started_at").collect()
    assert [(r["user_id"], r["started_at"].minute, r["ended_at"].minute, r["rejections"], float(r["amount_total"]), r["vendors"]) for r in found] == [
        ("a", 0, 20, 3, 3.0, 2), ("a", 31, 31, 2, 3.0, 2), ("b", 35, 35, 1, 0.0, 1), ("c", 0, 0, 1, 0.0, 1), ("c", 11, 11, 1, 1.5, 1),
    ]
    assert rejection_incidents(table.limit(0)).count() == 0
