"""Scoring against a history that decisions join: brute force over every version a request can see, and its edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swipecheck.operators import livehistory
from swipecheck.operators import messages as msg
from swipecheck.plans import common, scoring_jobs
from tests.oracle import assert_same

TIMED = ["partition", "offset", "timestamp"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_brute_force_in_chunks_of_any_size(spark, folder, request):
    base = request.getfixturevalue(folder)
    requests = msg.parse_requests(common.table(spark, base, "request_messages"), TIMED)
    decisions = msg.parse_decisions(common.table(spark, base, "decision_messages"), TIMED)
    for rows in (70, 20_000):
        decided = livehistory.decide_with_live_history(requests, common.history(spark, base), decisions, chunk_rows=rows)
        assert_same(decided, scoring_jobs.SCREEN_WITH_LIVE_HISTORY_SQL, base)


def test_without_decisions_equals_fixed_history(spark, sf001):
    requests = msg.parse_requests(common.table(spark, sf001, "request_messages"), TIMED)
    decisions = msg.parse_decisions(common.table(spark, sf001, "decision_messages").limit(0), TIMED)
    live = livehistory.decide_with_live_history(requests, common.history(spark, sf001), decisions)
    fixed = scoring_jobs.decide(spark, sf001).select(*live.columns)
    assert sorted(map(str, live.collect())) == sorted(map(str, fixed.collect()))


def test_decisions_replace_what_they_correct(spark):
    """All transactions are made up.  The first food purchase moves to another user, and the tie then falls to travel."""
    at = lambda minute: dt.datetime(2026, 1, 1, 0, minute)
    stored = [("a", "1", "Food", "V", "5", 1), ("b", "1", "Travel", "V", "5", 2), ("c", "1", "Food", "V", "5", 3), ("d", "1", "Travel", "V", "5", 4)]
    history = spark.createDataFrame(stored, "transaction_id string, user_id string, transaction_type string, vendor string, amount string, seq bigint")
    decided = [("a", "2", "Food", "V", "5", at(10), 0, 0), ("e", "1", "Food", "V", "5", at(20), 0, 1), ("e", "1", "Food", None, "5", at(30), 0, 2)]
    decisions = spark.createDataFrame(decided, "transaction_id string, user_id string, transaction_type string, vendor string, amount string, timestamp timestamp, partition int, offset bigint")
    asked = [(0, i, at(minute), str(i), "1", "Food", "V", "5", None) for i, minute in enumerate((10, 11, 21, 31))]
    requests = spark.createDataFrame(asked, "partition int, offset bigint, timestamp timestamp, transaction_id string, user_id string, transaction_type string, vendor string, amount string, error string")
    for rows in (1, 100):
        changes = livehistory.profile_changes(livehistory.versions(history, decisions))
        found = livehistory.profiles_at_request(requests, changes, rows).orderBy("offset").collect()
        assert [(r["purchases"], r["category_rank"]) for r in found] == [(4, 1), (3, 2), (4, 2), (3, 2)]
    empty = livehistory.decide_with_live_history(requests.limit(0), history.limit(0), decisions.limit(0))
    assert empty.count() == 0 and requests.select(F.max("offset")).first()[0] == 3
