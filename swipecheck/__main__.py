"""Run one job over a folder of stored tables and write its result as Parquet.

    python -m swipecheck decide /data/screening /data/out/decisions
    python -m swipecheck --list
"""

from __future__ import annotations

import argparse
import sys

from swipecheck.jobs import catalogue
from swipecheck.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="swipecheck", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="job")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.base_dir and args.output):
        parser.error("job, base_dir and output are required")
    spark = build_session(f"swipecheck-{args.job}")
    jobs[args.job](spark, args.base_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
