"""Requests, files and clicks all the way into tables: restarts, replays and other micro-batches change no row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from swipecheck.plans import common, file_jobs, message_jobs, stream_jobs
from swipecheck.session import scratch_path
from swipecheck.streaming import jobs
from swipecheck.streaming.sinks import read_batches
from tests.oracle import rows_of

WRITTEN = stream_jobs.WRITTEN


def same(a, b) -> bool:
    return rows_of(map(tuple, a.collect())) == rows_of(map(tuple, b.collect()))


def test_click_batches_follow_offsets_not_files(spark, sf01):
    clicks = message_jobs.parse_clicks(spark, sf01)
    want = clicks.select(F.floor(F.col("offset") / 1000).alias("batch_id"), "recordtime", "eventid", "url", "ip")
    assert same(stream_jobs.query_click_batches(spark, sf01), want)
    counts = stream_jobs.query_click_batches(spark, sf01, "SELECT count(*) AS n FROM csmessages", size=400)
    assert same(counts, clicks.groupBy(F.floor(F.col("offset") / 400).alias("batch_id")).count())


def test_click_batches_resume(spark):
    """Clicks are made up; offsets 20 to 29 hold none, and the second run finds the topic longer."""
    root = scratch_path(spark, "clicks")
    topic = lambda offsets: spark.createDataFrame([(o,) for o in offsets], "offset bigint")
    count = lambda batch: batch.groupBy().count()
    for offsets in ([], range(20), [*range(20), *range(30, 45)], [*range(20), *range(30, 45)]):
        jobs.query_offset_batches(topic(offsets), root + "/plan", count, root + "/out", root + "/checkpoint", size=10)
    found = read_batches(spark, root + "/out", keep_batch_id=True).collect()
    assert {r["batch_id"]: r["count"] for r in found} == {0: 10, 1: 10, 3: 10, 4: 5}


def test_landing_folders_are_screened_side_by_side(spark, sf001, tmp_path):
    lines: dict[str, list[tuple[int, str]]] = {}
    for row in common.table(spark, sf001, "txn_csv_lines").collect():
        lines.setdefault(row["file_name"], []).append((row["line_no"], row["line"]))
    for at, (name, numbered) in enumerate(lines.items()):
        (tmp_path / str(at % 2)).mkdir(exist_ok=True)
        (tmp_path / str(at % 2) / name).write_text("\n".join(line for _, line in sorted(numbered)), newline="")
    patterns = [f"{tmp_path}/{folder}/*" for folder in ("0", "1", "none*")]
    want = file_jobs.screen_csv_files(spark, sf001)
    assert same(stream_jobs.screen_landed_files(spark, patterns, common.history(spark, sf001)).select(*want.columns), want)
