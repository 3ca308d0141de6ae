"""Upkeep of the history against reference SQL, and the laws its jobs keep."""

from __future__ import annotations

import pytest
from swipecheck.operators import upkeep
from swipecheck.schemas import DECISION_FIELDS


def test_repaired_values(spark):
    """All rows are made up."""
    vendors = spark.createDataFrame([("V", "Food"), ("W", "Travel"), ("X", "travel")], "vendor string, category string")
    cases = [(" 0900\n", "$  17", None, "V"), ("00", " 45.10 ", "fOOD ", "W"), ("a 01", "$ x", "TRAVEL", "V"), ("7", None, "Other", None)]
    want = [("900", "17", "Food", None), ("0", "45.10", "Food", None), ("a 01", "$ x", "TRAVEL", "bad_amount"), ("7", None, "Other", "missing_field")]
    rows = [(str(i), u, "", a, "", t, v, None, None, None, i) for i, (u, a, t, v) in enumerate(cases)]
    schema = ", ".join(f"{c} string" for c in DECISION_FIELDS) + ", created_at timestamp, stored_at timestamp, seq bigint"
    found = upkeep.repair_history(spark.createDataFrame(rows, schema), vendors).orderBy("seq").collect()
    assert [(r["user_id"], r["amount"], r["transaction_type"], r["error"]) for r in found] == want
