"""Jobs without reference SQL, checked against plain-Python versions or exact counts."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from swipecheck.plans import common, file_jobs, message_jobs, report_jobs, scoring_jobs
from swipecheck.schemas import CLICK_FIELDS, DECISION_FIELDS, TXN_FIELDS
from tests.oracle import rows_of


def decision_values(base_dir: str) -> list[tuple]:
    t = pq.read_table(f"{base_dir}/decision_messages.parquet", columns=["partition", "offset", "value"])
    return list(zip(t.column("partition").to_pylist(), t.column("offset").to_pylist(), t.column("value").to_pylist()))


def as_object(raw: bytes | None):
    if raw is None:
        return None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def test_json_to_delimited_matches_python(spark, sf01):
    want = []
    for p, o, raw in decision_values(sf01):
        obj = as_object(raw)
        if obj is None or any(isinstance(v, (dict, list)) for v in obj.values()):
            continue
        text = ",".join("" if v is None else ("true" if v is True else "false" if v is False else str(v)) for v in obj.values())
        want.append((p, o, text))
    got = message_jobs.json_to_delimited(spark, sf01).collect()
    assert rows_of(tuple(r) for r in got) == rows_of(want)


def test_infer_decision_schema_matches_python(spark, sf01):
    seen: dict[str, list] = {}
    for _p, _o, raw in decision_values(sf01):
        obj = as_object(raw)
        for k, v in (obj or {}).items():
            seen.setdefault(k, []).append(v)
    want = []
    for k, vals in seen.items():
        nn = [v for v in vals if v is not None]
        if not nn or any(isinstance(v, str) for v in nn):
            t = "string"
        elif all(isinstance(v, int) and not isinstance(v, bool) for v in nn):
            t = "bigint"
        elif all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in nn):
            t = "double"
        elif all(isinstance(v, bool) for v in nn):
            t = "boolean"
        else:
            t = "string"
        want.append((k, t, len(vals)))
    assert rows_of(tuple(r) for r in message_jobs.infer_decision_schema(spark, sf01).collect()) == rows_of(want)


def test_decision_records_are_eight_fields_in_order(spark, sf001):
    recs = scoring_jobs.decision_records(spark, sf001).collect()
    decided = {(r["partition"], r["offset"]): r for r in scoring_jobs.decide(spark, sf001).collect()}
    assert len(recs) == sum(1 for r in decided.values() if r["error"] is None)
    for r in recs:
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(obj) == DECISION_FIELDS
        src = decided[(r["partition"], r["offset"])]
        assert [obj[c] for c in DECISION_FIELDS] == [src[c] for c in DECISION_FIELDS]
        assert bytes(r["key"]).decode("utf-8") == src["user_id"]


def test_encode_envelopes_shape(spark, sf001):
    for r in message_jobs.encode_envelopes(spark, sf001).collect():
        env = json.loads(r["envelope"])
        assert list(env) == ["records"] and len(env["records"]) == 1
        assert list(env["records"][0]["value"]) == TXN_FIELDS


def test_replay_messages_parse_back(spark, sf001):
    msgs = file_jobs.replay_csv_to_request_topic(spark, sf001).collect()
    rows = {(r["file_name"], r["line_no"]): r for r in file_jobs.read_transactions_csv(spark, sf001).collect()}
    assert len(msgs) == len(rows)
    for m in msgs:
        obj = json.loads(bytes(m["value"]).decode("utf-8"))
        src = rows[(m["file_name"], m["line_no"])]
        assert list(obj) == TXN_FIELDS and [obj[c] for c in TXN_FIELDS] == [src[c] for c in TXN_FIELDS]


def test_approx_distinct_users_within_bound(spark, sf01):
    table = common.decision_table(spark, sf01)
    exact = {r[0]: r[1] for r in table.groupBy("approval_status").agg(F.count_distinct("user_id")).collect()}
    for r in report_jobs.approx_distinct_users(spark, sf01).collect():
        e = exact[r["approval_status"]]
        assert abs(r["users_estimate"] - e) <= max(0.05 * e, 0), (r, e)


def test_amount_quantiles_within_rank_bound(spark, sf01):
    from swipecheck.operators import history as hist

    prows = hist.profile_rows(common.history(spark, sf01)).select("transaction_type", "amount_value").collect()
    by_type: dict[str, list] = {}
    for t, a in prows:
        by_type.setdefault(t, []).append(a)
    for r in report_jobs.approx_amount_quantiles(spark, sf01).collect():
        vals = sorted(by_type[r["transaction_type"]])
        n = len(vals)
        assert r["purchases"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1), (r, col)


def test_top_vendors_thresholds(spark, sf01):
    parsed = message_jobs.parse_request_json(spark, sf01).where(F.col("vendor").isNotNull())
    n = parsed.count()
    exact = {r[0]: r[1] for r in parsed.groupBy("vendor").count().collect()}
    got = {r["vendor"]: r["count_estimate"] for r in message_jobs.approx_top_vendors(spark, sf01).collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got and abs(got[v] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert v not in got


def test_table_writes(spark, sf001):
    clicks = message_jobs.parse_clicks(spark, sf001)
    blank = {"": None}
    stored = rows_of(tuple(r) for r in file_jobs.insert_clicks_by_position(spark, sf001).collect())
    assert stored == rows_of(tuple(blank.get(v, v) for v in r) for r in clicks.select(*CLICK_FIELDS).collect())
    short = message_jobs.parse_short_txns(spark, sf001)
    loaded = file_jobs.load_short_txn_table(spark, sf001)
    assert rows_of(tuple(r) for r in loaded.collect()) == rows_of(tuple(r)[2:6] for r in short.collect())
    table = common.decision_table(spark, sf001).select(*DECISION_FIELDS)
    first, later = table.where("user_id < '5'"), table.where("NOT (user_id < '5') OR user_id IS NULL")
    appended = report_jobs.append_batches_by_name(spark, [first, later.select(*reversed(later.columns))])
    assert rows_of(tuple(r) for r in appended.collect()) == rows_of(tuple(r) for r in table.collect())


def test_history_user_filter_default(spark, sf001):
    rows = scoring_jobs.user_history(spark, sf001).collect()
    assert rows and all(r["user_id"] == "900" for r in rows)


def test_user_profiles_agree_with_counts(spark, sf01):
    profiles = {r["user_id"]: r for r in scoring_jobs.user_profiles(spark, sf01).collect()}
    spend = {r["user_id"]: r for r in scoring_jobs.spend_stats(spark, sf01).collect()}
    cats: dict[str, dict] = {}
    for r in scoring_jobs.category_counts(spark, sf01).collect():
        cats.setdefault(r["user_id"], {})[r["transaction_type"]] = r["purchases"]
    vends: dict[str, dict] = {}
    for r in scoring_jobs.vendor_counts(spark, sf01).collect():
        vends.setdefault(r["user_id"], {})[r["vendor"]] = r["purchases"]
    assert set(profiles) == set(spend) == set(cats) == set(vends)
    for u, p in profiles.items():
        assert p["purchases"] == spend[u]["purchases"] >= 1
        assert p["total_amount"] == spend[u]["total_amount"]
        assert dict(p["category_counts"]) == cats[u]
        assert dict(p["vendor_counts"]) == vends[u]
        assert sum(p["category_counts"].values()) == p["purchases"] == sum(p["vendor_counts"].values())
