"""Stream behaviour across micro-batches, on small topics written by the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from swipecheck.operators import history as hist
from swipecheck.operators import profiles, scoring
from swipecheck.operators import messages as msg
from swipecheck.schemas import MESSAGE_SCHEMA, REQUEST_TOPIC, SHORT_TXN_TOPIC, TEXT_TOPIC
from swipecheck.sources.topics import stream_topic_files
from swipecheck.streaming import jobs
from swipecheck.streaming.sinks import read_batches, run_to_end
from tests.test_scoring_cases import history_df

T0 = dt.datetime(2026, 1, 1)


def write_topic_file(spark, folder: str, name: str, rows: list[tuple], shift: dict | None = None) -> None:
    """rows: (topic, partition, offset, key text or None, value text or None).

    ``shift`` moves the producer time of the message at a given offset by a timedelta.
    """
    shift = shift or {}
    data = [
        (
            None if k is None else k.encode(),
            None if v is None else v.encode(),
            t,
            p,
            o,
            T0 + dt.timedelta(seconds=o) + shift.get(o, dt.timedelta(0)),
            0,
        )
        for t, p, o, k, v in rows
    ]
    out = tempfile.mkdtemp(prefix="topicfile-")
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    os.rename(os.path.join(out, part), os.path.join(folder, name))


def request(offset: int, user: str, category: str, vendor: str, amount: str) -> tuple:
    # Made-up scoring request for the test.
    value = json.dumps(
        {"transaction_id": str(offset), "user_id": user, "card_number": "000000000001", "amount": amount,
         "description": "d", "transaction_type": category, "vendor": vendor}
    )
    return (REQUEST_TOPIC, 0, offset, user, value)


def test_history_appended_between_batches_is_seen(spark):
    topic = tempfile.mkdtemp(prefix="req-")
    hist_dir = tempfile.mkdtemp(prefix="hist-")
    root = tempfile.mkdtemp(prefix="run-")
    full = history_df(spark)
    full.where("seq <= 3").write.mode("append").parquet(hist_dir)

    def read_history():
        return spark.read.parquet(hist_dir)

    def run():
        stream = stream_topic_files(spark, topic, topics=[REQUEST_TOPIC], max_files_per_trigger=1)
        jobs.screen_requests(stream, read_history, root + "/decided", root + "/topic", root + "/ck")

    write_topic_file(spark, topic, "a.parquet", [request(0, "41", "Leisure", "Amazon", "10.00")])
    run()
    full.where("seq > 3").write.mode("append").parquet(hist_dir)
    write_topic_file(spark, topic, "b.parquet", [request(1, "41", "Leisure", "Amazon", "10.00")])
    run()
    got = {r["offset"]: r for r in read_batches(spark, root + "/decided").collect()}
    # Before the append user 41 had never bought Leisure; afterwards Leisure and Amazon are known.
    assert got[0]["score"] < got[1]["score"]
    prof_all = profiles.scoring_profiles_from_rows(hist.profile_rows(full))
    value = request(1, "41", "Leisure", "Amazon", "10.00")[4].encode()
    one = spark.createDataFrame([(b"41", value, REQUEST_TOPIC, 0, 1, T0, 0)], MESSAGE_SCHEMA)
    req = msg.parse_requests(one).drop("raw_value")
    assert scoring.decide(req, prof_all).first()["score"] == got[1]["score"]
    published = read_batches(spark, root + "/topic").count()
    assert published == 2


def test_empty_batch_leaves_overwrite_table(spark):
    topic = tempfile.mkdtemp(prefix="short-")
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up short transactions; the second file holds only text lines.
    write_topic_file(spark, topic, "a.parquet", [(SHORT_TXN_TOPIC, 0, 0, None, " 1, 2,3,$ 17"), (SHORT_TXN_TOPIC, 0, 1, None, "4,5,6,7")])
    write_topic_file(spark, topic, "b.parquet", [(TEXT_TOPIC, 0, 2, None, "hello")])
    stream = stream_topic_files(spark, topic, topics=[SHORT_TXN_TOPIC], max_files_per_trigger=1)
    jobs.ingest_overwrite(stream, "short_edge", root + "/table", root + "/ck")
    rows = sorted(tuple(r) for r in spark.table("short_edge").collect())
    assert rows == [(" 1", " 2", "3", "$ 17"), ("4", "5", "6", "7")]


def test_word_counts_are_per_batch(spark):
    topic = tempfile.mkdtemp(prefix="text-")
    root = tempfile.mkdtemp(prefix="run-")
    write_topic_file(spark, topic, "a.parquet", [(TEXT_TOPIC, 0, 0, None, "word")])
    write_topic_file(spark, topic, "b.parquet", [(TEXT_TOPIC, 0, 1, None, "word")])
    stream = stream_topic_files(spark, topic, topics=[TEXT_TOPIC], max_files_per_trigger=1)
    jobs.batch_word_counts(stream, root + "/out", root + "/ck")
    got = sorted(tuple(r) for r in read_batches(spark, root + "/out", keep_batch_id=True).select("batch_id", "word", "n").collect())
    assert got == [(0, "word", 1), (1, "word", 1)]


def test_stateful_state_survives_a_restart(spark):
    """A request after a restart is scored against the state saved before the stop."""
    topic = tempfile.mkdtemp(prefix="req-")
    root = tempfile.mkdtemp(prefix="run-")
    seed = jobs.profile_seed(history_df(spark).where("seq > 100"))

    def run():
        stream = stream_topic_files(spark, topic, topics=[REQUEST_TOPIC], max_files_per_trigger=1)
        decided = jobs.stateful_decide(stream, seed)
        run_to_end(decided.writeStream.format("parquet").option("path", root + "/out").outputMode("append"), root + "/ck")

    write_topic_file(spark, topic, "a.parquet", [request(0, "77", "Dining", "Noodle Yard", "10.00")])
    run()
    write_topic_file(spark, topic, "b.parquet", [request(1, "77", "Dining", "Noodle Yard", "10.00")])
    run()
    got = {r["offset"]: r for r in spark.read.parquet(root + "/out").collect()}
    assert len(got) == 2
    assert got[0]["score"] == 0 and got[0]["approval_status"] == "REJECTED"
    assert got[1]["score"] == 100 and got[1]["approval_status"] == "APPROVED"


def test_stored_profiles_enter_the_state_once(spark):
    """A user's stored profile counts for a first request after a restart too; the seed is then given empty."""
    topic = tempfile.mkdtemp(prefix="req-")
    root = tempfile.mkdtemp(prefix="run-")
    seed = spark.createDataFrame(
        [("5", '{"purchases":2,"total_amount":20.00,"cat_names":["Dining"],"cat_counts":[2],"cat_first":[1],'
               '"ven_names":["Noodle Yard"],"ven_counts":[2],"ven_first":[1]}')], "user_id string, seed string"
    )
    broken = (REQUEST_TOPIC, 0, 2, None, "{")
    for name, messages, profiles in (
        ("a.parquet", [request(0, "77", "Rent", "Cozy", "10.00")], seed),
        ("b.parquet", [request(1, "5", "Dining", "Noodle Yard", "10.00"), broken], seed.where("false")),
    ):
        write_topic_file(spark, topic, name, messages)
        decided = jobs.stateful_decide(stream_topic_files(spark, topic, topics=[REQUEST_TOPIC], max_files_per_trigger=1), profiles, groups=2)
        run_to_end(decided.writeStream.format("parquet").option("path", root + "/out").outputMode("append"), root + "/ck")
    got = {r["offset"]: (r["score"], r["approval_status"], r["error"]) for r in spark.read.parquet(root + "/out").collect()}
    assert got == {0: (0, "REJECTED", None), 1: (100, "APPROVED", None), 2: (None, None, "bad_json")}


def test_replayed_micro_batch_adds_nothing(spark, sf001):
    """Remove the last commit so the final micro-batch runs again; the log and the items stay the same."""
    topic = tempfile.mkdtemp(prefix="dec-")
    root = tempfile.mkdtemp(prefix="run-")
    src = spark.read.parquet(os.path.join(sf001, "decision_messages.parquet"))
    for i, (lo, hi) in enumerate([(0, 30), (30, 10**9)]):
        out = tempfile.mkdtemp(prefix="part-")
        src.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.mode("overwrite").parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, part), os.path.join(topic, f"{i}.parquet"))

    def run():
        stream = stream_topic_files(spark, topic, max_files_per_trigger=1)
        jobs.log_decisions(stream, root + "/log", root + "/ck")

    run()
    first = sorted(map(tuple, spark.read.parquet(root + "/log").collect()), key=str)
    commits = os.path.join(root, "ck", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    again = sorted(map(tuple, spark.read.parquet(root + "/log").collect()), key=str)
    assert again == first
    items = jobs.current_items(spark.read.parquet(root + "/log"))
    assert items.count() == items.select("transaction_id").distinct().count()


def test_dedupe_keeps_late_originals_and_drops_copies(spark):
    topic = tempfile.mkdtemp(prefix="dup-")
    root = tempfile.mkdtemp(prefix="run-")
    first = request(0, "1", "Dining", "A", "1.00")
    copy = (REQUEST_TOPIC, 1, 5, first[3], first[4])
    late = request(1, "2", "Dining", "B", "2.00")
    ten_days = dt.timedelta(days=10)
    write_topic_file(spark, topic, "a.parquet", [first, request(2, "3", "Rent", "C", "3.00")], {0: ten_days, 2: ten_days})
    # The copy arrives in the next batch; the other message was produced ten days before the first batch.
    write_topic_file(spark, topic, "b.parquet", [copy, late], {5: ten_days})
    stream = stream_topic_files(spark, topic, topics=[REQUEST_TOPIC], max_files_per_trigger=1)
    deduped = jobs.dedupe_requests(stream)
    run_to_end(deduped.writeStream.format("parquet").option("path", root + "/out").outputMode("append"), root + "/ck")
    got = sorted((r["partition"], r["offset"]) for r in spark.read.parquet(root + "/out").collect())
    assert got == [(0, 0), (0, 1), (0, 2)]
