"""Hand-worked scoring cases over a small history built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swipecheck.operators import history as hist
from swipecheck.operators import pointintime, profiles, scoring

HISTORY = [
    # seq, user_id, transaction_type, vendor, amount
    (1, "41", "Dining", "UberEats", "20.00"),
    (2, "41", "Transportation", "Lyft", "30.00"),
    (3, "41", "Dining", "GrubHub", "40.00"),
    (4, "41", "Dining", "UberEats", "50.00"),
    (5, "41", "Transportation", "Uber", "60.00"),
    (6, "41", "Leisure", "Amazon", "100.00"),
    (7, "8", "Dining", "UberEats", "0.00"),
    (8, "9", "Dining", "UberEats", "-10.00"),
]

CASES = [
    # user_id, transaction_type, vendor, amount, score, status
    ("41", "Dining", "UberEats", "50.05", 100.0, "APPROVED"),
    ("41", "Dining", "UberEats", "100.00", 85.0, "APPROVED"),
    ("41", "Dining", "DoorDash", "99.99", 68.0, "APPROVED"),
    ("41", "Dining", "DoorDash", "100.00", 53.0, "REJECTED"),
    ("41", "Transportation", "MTA", "10.00", 62.4, "REJECTED"),
    ("41", "Dining", "GrubHub", "10.00", 97.049587, "APPROVED"),
    ("41", "Leisure", "Amazon", "150.00", 69.531229, "APPROVED"),
    ("41", "Rent", "Cozy", "10.00", 15.0, "REJECTED"),
    ("41", "Rent", "UberEats", "10.00", 47.0, "REJECTED"),
    ("9", "Dining", "DoorDash", "500.00", 68.0, "APPROVED"),
    ("7", "Dining", "UberEats", "10.00", 0.0, "REJECTED"),
    ("8", "Dining", "UberEats", "5.00", 85.0, "APPROVED"),
]


def history_df(spark, rows=HISTORY):
    base = dt.datetime(2025, 1, 1)
    data = [
        (str(100 + seq), u, "000000000000", a, "d", t, v, None, base + dt.timedelta(hours=seq), base + dt.timedelta(hours=seq), seq)
        for seq, u, t, v, a in rows
    ]
    schema = (
        "transaction_id string, user_id string, card_number string, amount string, description string, "
        "transaction_type string, vendor string, approval_status string, created_at timestamp, "
        "stored_at timestamp, seq bigint"
    )
    return spark.createDataFrame(data, schema)


def requests_df(spark, cases=CASES):
    data = [(i, 0, str(i), u, "1", a, "d", t, v, None) for i, (u, t, v, a, *_rest) in enumerate(cases)]
    schema = (
        "offset bigint, partition int, transaction_id string, user_id string, card_number string, amount string, "
        "description string, transaction_type string, vendor string, error string"
    )
    return spark.createDataFrame(data, schema)


def test_golden_cases(spark):
    prof = profiles.scoring_profiles_from_rows(hist.profile_rows(history_df(spark)))
    got = {r["offset"]: r for r in scoring.decide(requests_df(spark), prof).collect()}
    for i, (*_fields, score, status) in enumerate(CASES):
        assert got[i]["score"] == pytest.approx(score, abs=1e-6), (i, got[i])
        assert got[i]["approval_status"] == status, (i, got[i])


def test_both_profile_builders_agree(spark):
    rows = hist.profile_rows(history_df(spark))
    a = profiles.scoring_profiles_from_rows(rows).collect()
    b = profiles.scoring_profiles(profiles.profile_cells(rows)).collect()
    key = lambda r: r["user_id"]
    assert sorted(map(lambda r: r.asDict(), a), key=lambda d: d["user_id"]) == sorted(
        map(lambda r: r.asDict(), b), key=lambda d: d["user_id"]
    )


def test_latest_rows_carry_their_key_once(spark):
    latest = hist.current_rows(history_df(spark).select("transaction_id", "seq", "vendor"))
    assert latest.columns == ["transaction_id", "seq", "vendor"]
    assert "struct(transaction_id" not in latest._jdf.queryExecution().executedPlan().toString()


def test_ranks_are_found_where_the_counts_of_a_user_meet(spark):
    """One shuffle counts the rows and one packs the counts per user; ranking them needs no other."""
    rows = spark.createDataFrame([], "user_id string, transaction_type string, vendor string, amount_value decimal(18,2), seq bigint")
    plan = profiles.scoring_profiles_from_rows(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == 2


def test_vendor_ties_keep_first_seen_order(spark):
    ranks = profiles.vendor_ranks(profiles.profile_cells(hist.profile_rows(history_df(spark))))
    got = {r["vendor"]: r["rank"] for r in ranks.where("user_id = '41'").collect()}
    assert got == {"UberEats": 1, "Lyft": 2, "GrubHub": 3, "Uber": 4, "Amazon": 5}


def test_error_rows_get_no_decision(spark):
    reqs = requests_df(spark, [("41", "Dining", None, "50.05", None, None)]).withColumn(
        "error", F.lit("missing_field")
    )
    prof = profiles.scoring_profiles_from_rows(hist.profile_rows(history_df(spark)))
    row = scoring.decide(reqs, prof).collect()[0]
    assert row["score"] is None and row["approval_status"] is None


def test_point_in_time_first_rows_and_late_history(spark):
    """Each row sees only earlier rows: the first row of a user scores 0."""
    out = {r["seq"]: r for r in pointintime.decide_point_in_time(history_df(spark)).collect()}
    assert out[1]["score"] == 0 and out[1]["approval_status"] == "REJECTED"
    # seq 4: Dining/UberEats seen once before (rank 1 category, rank 1 vendor), 50 < 2 * mean(20, 30, 40).
    assert out[4]["score"] == pytest.approx(25 + 15 + 15 + 28 + 17)
    assert out[7]["score"] == 0


def test_point_in_time_matches_per_row_rescoring(spark):
    """Deciding row t with history = rows before t gives the same as the growing-history job."""
    hist_df = history_df(spark)
    pit = {r["seq"]: r["score"] for r in pointintime.decide_point_in_time(hist_df).collect()}
    for seq, u, t, v, a in HISTORY:
        earlier = hist_df.where(F.col("seq") < seq)
        prof = profiles.scoring_profiles_from_rows(hist.profile_rows(earlier))
        req = requests_df(spark, [(u, t, v, a, None, None)])
        got = scoring.decide(req, prof).collect()[0]["score"]
        assert pit[seq] == pytest.approx(got, abs=1e-6), seq


def test_buckets_do_not_change_results(spark):
    """Running totals split by time bucket equal one bucket per user, and users that are not split at all."""
    h = history_df(spark)

    def scores(**options) -> dict[int, float]:
        return {r["seq"]: r["score"] for r in pointintime.decide_point_in_time(h, **options).collect()}

    whole = scores()
    for bucket in (F.lit(0), F.col("seq"), pointintime.hour_bucket(hours=24)):
        assert scores(bucket=bucket, busy_rows=1) == whole


def test_rows_of_ordinary_users_are_shuffled_once(spark):
    """Totals, occurrences and both ranks are found where the user's rows have met."""
    decided = pointintime.decide_point_in_time(history_df(spark))
    assert decided._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(") == 1
