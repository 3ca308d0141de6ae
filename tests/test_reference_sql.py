"""Each job equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from swipecheck.plans import file_jobs, message_jobs, report_jobs, scoring_jobs
from tests.oracle import assert_same

CASES = {
    "spend_stats": (scoring_jobs.spend_stats, scoring_jobs.SPEND_STATS_SQL),
    "category_counts": (scoring_jobs.category_counts, scoring_jobs.CATEGORY_COUNTS_SQL),
    "vendor_counts": (scoring_jobs.vendor_counts, scoring_jobs.VENDOR_COUNTS_SQL),
    "category_ranks": (scoring_jobs.category_ranks, scoring_jobs.CATEGORY_RANKS_SQL),
    "vendor_ranks": (scoring_jobs.vendor_ranks, scoring_jobs.VENDOR_RANKS_SQL),
    "user_history": (scoring_jobs.user_history, scoring_jobs.USER_HISTORY_SQL),
    "parse_amounts": (scoring_jobs.parse_amounts, scoring_jobs.PARSE_AMOUNTS_SQL),
    "decide": (scoring_jobs.decide, scoring_jobs.DECIDE_SQL),
    "confidence_score": (scoring_jobs.confidence_score, scoring_jobs.CONFIDENCE_SCORE_SQL),
    "attach_profile": (scoring_jobs.attach_profile, scoring_jobs.ATTACH_PROFILE_SQL),
    "user_decision_summary": (scoring_jobs.user_decision_summary, scoring_jobs.USER_DECISION_SUMMARY_SQL),
    "category_approval_rates": (scoring_jobs.category_approval_rates, scoring_jobs.CATEGORY_APPROVAL_RATES_SQL),
    "backfill_decisions": (scoring_jobs.backfill_decisions, scoring_jobs.BACKFILL_DECISIONS_SQL),
    "screen_with_live_history": (scoring_jobs.screen_with_live_history, scoring_jobs.SCREEN_WITH_LIVE_HISTORY_SQL),
    "threshold_backtest": (scoring_jobs.threshold_backtest, scoring_jobs.THRESHOLD_BACKTEST_SQL),
    "message_values": (message_jobs.message_values, message_jobs.MESSAGE_VALUES_SQL),
    "parse_request_json": (message_jobs.parse_request_json, message_jobs.PARSE_REQUEST_JSON_SQL),
    "quarantine_bad_requests": (message_jobs.quarantine_bad_requests, message_jobs.QUARANTINE_BAD_REQUESTS_SQL),
    "unwrap_envelopes": (message_jobs.unwrap_envelopes, message_jobs.UNWRAP_ENVELOPES_SQL),
    "preview_batch": (message_jobs.preview_batch, message_jobs.PREVIEW_BATCH_SQL),
    "parse_short_txns": (message_jobs.parse_short_txns, message_jobs.PARSE_SHORT_TXNS_SQL),
    "parse_clicks": (message_jobs.parse_clicks, message_jobs.PARSE_CLICKS_SQL),
    "format_delimited": (message_jobs.format_delimited, message_jobs.FORMAT_DELIMITED_SQL),
    "word_counts": (message_jobs.word_counts, message_jobs.WORD_COUNTS_SQL),
    "dedupe_messages": (message_jobs.dedupe_messages, message_jobs.DEDUPE_MESSAGES_SQL),
    "read_topics": (message_jobs.read_topics, message_jobs.READ_TOPICS_SQL),
    "request_velocity": (message_jobs.request_velocity, message_jobs.REQUEST_VELOCITY_SQL),
    "flatten_deliveries": (message_jobs.flatten_deliveries, message_jobs.FLATTEN_DELIVERIES_SQL),
    "scan_decisions": (report_jobs.scan_decisions, report_jobs.SCAN_DECISIONS_SQL),
    "filter_by_users": (report_jobs.filter_by_users, report_jobs.FILTER_BY_USERS_SQL),
    "filter_by_status": (report_jobs.filter_by_status, report_jobs.FILTER_BY_STATUS_SQL),
    "total_transactions": (report_jobs.total_transactions, report_jobs.TOTAL_TRANSACTIONS_SQL),
    "decision_dashboard": (report_jobs.decision_dashboard, report_jobs.DECISION_DASHBOARD_SQL),
    "decision_totals": (report_jobs.decision_totals, report_jobs.DECISION_TOTALS_SQL),
    "filter_options": (report_jobs.filter_options, report_jobs.FILTER_OPTIONS_SQL),
    "sort_report": (report_jobs.sort_report, report_jobs.SORT_REPORT_SQL),
    "upsert_decisions": (report_jobs.upsert_decisions, report_jobs.UPSERT_DECISIONS_SQL),
    "upsert_by_key": (report_jobs.upsert_by_key, report_jobs.UPSERT_BY_KEY_SQL),
    "history_quality_report": (report_jobs.history_quality_report, report_jobs.HISTORY_QUALITY_REPORT_SQL),
    "category_vendor_mismatches": (report_jobs.category_vendor_mismatches, report_jobs.CATEGORY_VENDOR_MISMATCHES_SQL),
    "read_transactions_csv": (file_jobs.read_transactions_csv, file_jobs.READ_TRANSACTIONS_CSV_SQL),
    "screen_csv_files": (file_jobs.screen_csv_files, file_jobs.SCREEN_CSV_FILES_SQL),
    "decode_payloads": (message_jobs.decode_payloads, message_jobs.DECODE_PAYLOADS_SQL),
    "screen_delivery_events": (message_jobs.screen_delivery_events, message_jobs.SCREEN_DELIVERY_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name", ["decide", "parse_request_json", "read_transactions_csv", "upsert_by_key", "word_counts",
     "history_quality_report", "backfill_decisions", "threshold_backtest", "screen_csv_files", "screen_delivery_events", "upsert_decisions"])
def test_odd_tables(spark, odd, name):
    """Tables with nulls, repeated rows and repeated keys give the same answers."""
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
