"""Jobs over small tables that the test builds, with results worked out by hand."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from swipecheck.functions.json_fields import found_text_fields
from swipecheck.plans import scoring_jobs, stream_jobs
from swipecheck.schemas import DECISION_TOPIC, SHORT_TXN_TOPIC, TEXT_TOPIC
from swipecheck.session import checkpoint_root
from swipecheck.sources.topics import stream_topic_files
from swipecheck.streaming import jobs
from tests.test_scoring_cases import history_df
from tests.test_stream_edges import request, write_topic_file


def rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


@pytest.fixture
def scoring_tables(spark, tmp_path) -> str:
    history_df(spark).write.parquet(str(tmp_path / "txn_history.parquet"))
    os.mkdir(tmp_path / "request_messages.parquet")
    write_topic_file(
        spark, str(tmp_path / "request_messages.parquet"), "a.parquet",
        [
            request(0, "41", "Dining", "UberEats", "50.05"),
            request(1, "41", "Transportation", "MTA", "100.00"),
            request(2, "7", "Dining", "UberEats", "1.00"),
            request(0, "41", "Dining", "UberEats", "50.05")[:2] + (3,) + request(0, "41", "Dining", "UberEats", "50.05")[3:],
        ],
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "job, want",
    [
        # User 41 bought Dining most, then Transportation, and most often from UberEats; the mean purchase is 50.
        (scoring_jobs.category_seen, [(True, 25), (True, 25), (False, 0)]),
        (scoring_jobs.vendor_seen, [(True, 15), (False, 0), (False, 0)]),
        (scoring_jobs.amount_points, [(15,), (0,), (0,)]),
        (scoring_jobs.category_rank_points, [(28.0,), (22.4,), (0.0,)]),
        (scoring_jobs.vendor_rank_points, [(17.0,), (0.0,), (0.0,)]),
    ],
)
def test_points_of_requests(spark, scoring_tables, job, want):
    want = [*want, want[0]]
    assert rows(job(spark, scoring_tables)) == [(0, offset, *values) for offset, values in enumerate(want)]


def test_redelivered_request_is_dropped(spark, scoring_tables):
    kept = stream_jobs.stream_dedupe_requests(spark, scoring_tables)
    assert sorted(row["key"].decode() for row in kept.collect()) == ["41", "41", "7"]


def test_line_topics(spark, tmp_path):
    os.mkdir(tmp_path / "line_messages.parquet")
    write_topic_file(
        spark, str(tmp_path / "line_messages.parquet"), "a.parquet",
        [(SHORT_TXN_TOPIC, 0, 0, None, "1,2,3,4"), (SHORT_TXN_TOPIC, 2, 0, None, "5,6,7,8"), (TEXT_TOPIC, 1, 0, None, "a b")],
    )
    stats = stream_jobs.stream_batch_stats(spark, str(tmp_path))
    assert rows(stats) == sorted([(0, SHORT_TXN_TOPIC, 2, 2), (0, TEXT_TOPIC, 1, 1)])
    assert rows(stream_jobs.ingest_short_txn_overwrite(spark, str(tmp_path))) == [("1", "2", "3", "4"), ("5", "6", "7", "8")]


def test_fields_found_in_later_batches_become_columns(spark, tmp_path):
    # Made-up decisions; the second file lands after the first run and brings a new field.
    topic, out = tmp_path / "topic", str(tmp_path / "out")
    os.mkdir(topic)
    batches = [['{"amount":12.50,"user_id":"1"}', '{"amount":"12.50","user_id":null}', "[]"], ['{"my.channel":"web","amount":1e3}', "{}"]]
    for number, values in enumerate(batches):
        messages = [(DECISION_TOPIC, 0, 10 * number + i, None, value) for i, value in enumerate(values)]
        write_topic_file(spark, str(topic), f"{number}.parquet", messages)
        stream = stream_topic_files(spark, str(topic), max_files_per_trigger=1)
        jobs.ingest_inferred_json(stream, out, str(tmp_path / "checkpoint"), found_text_fields)
    table = spark.read.option("mergeSchema", True).parquet(out).select("amount", "user_id", "`my.channel`")
    got = sorted(json.dumps(tuple(row)) for row in table.collect())
    assert got == sorted(map(json.dumps, [("12.50", "1", None), ("12.50", None, None), ("1e3", None, "web"), (None, None, None)]))


def test_backfill_leaves_only_its_result(spark, scoring_tables):
    scratch = checkpoint_root(spark)
    os.makedirs(scratch, exist_ok=True)
    before = set(os.listdir(scratch))
    assert scoring_jobs.backfill_decisions(spark, scoring_tables).count() == 8
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(scratch)) - before] == ["backfill_decisions"]


def test_backtest_of_repeated_and_unnamed_transactions(spark, tmp_path):
    """Copies and replaced rows do not count; a row without an id is part of the history but is not compared."""
    status = F.when(F.col("seq").isin(1, 2, 4), "APPROVED").when(F.col("seq") == 3, "REJECTED").when(F.col("seq") == 5, "PENDING")
    current = history_df(spark).withColumns({
        "approval_status": status, "transaction_id": F.when(F.col("seq") != 2, F.col("transaction_id")),
    })
    replaced = current.where("seq = 4").withColumns({"seq": F.lit(0).cast("bigint"), "approval_status": F.lit("REJECTED"), "vendor": F.lit(None).cast("string")})
    current.union(current).union(replaced).write.parquet(str(tmp_path / "txn_history.parquet"))
    # Scores 0 and 100 were approved, 68 was rejected.
    want = [(t, (0 >= t) + 1, int(68 < t), int(68 >= t), int(0 < t)) for t in range(101)]
    assert rows(scoring_jobs.threshold_backtest(spark, str(tmp_path))) == want
