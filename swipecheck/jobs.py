"""Catalogue of the runnable jobs, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swipecheck.plans import file_jobs, history_jobs, message_jobs, report_jobs, scoring_jobs, stream_jobs

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Every job that takes (spark, base_dir) and returns a DataFrame."""
    jobs: dict[str, Job] = {}
    for module in (scoring_jobs, message_jobs, report_jobs, file_jobs, history_jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                params = list(code.co_varnames[: code.co_argcount]) if code else []
                required = code.co_argcount - len(fn.__defaults__ or ()) if code else 0
                if params[:2] == ["spark", "base_dir"] and required == 2:
                    jobs[name] = fn
    return jobs
