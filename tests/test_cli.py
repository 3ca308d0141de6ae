"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os
import tempfile

from swipecheck.__main__ import main
from swipecheck.jobs import catalogue


def test_catalogue_holds_the_jobs():
    jobs = catalogue()
    for name in ("decide", "backfill_decisions", "screen_request_stream", "decision_dashboard", "write_transactions_csv"):
        assert name in jobs
    assert "topic_stream" not in jobs


def test_run_one_job(spark, sf001, capsys):
    assert main(["--list"]) == 0
    assert "decide" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "totals")
    assert main(["decision_totals", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 1
