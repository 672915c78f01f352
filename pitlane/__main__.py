"""Run one job from the command line.

    python -m pitlane race_winners /data/tables --show 20
    python -m pitlane transform_all /data/tables --master local[8]

Jobs are looked up by name in :mod:`pitlane.jobs`; each reads the stored tables
from the given folder, does its writes below ``spark.checkpoint.dir`` and
returns a DataFrame, of which the runner prints the first rows.
"""

from __future__ import annotations

import argparse
import sys

from pitlane.jobs import delivery, exports, ingest, refresh, reports, tables
from pitlane.session import build_session

MODULES = (tables, reports, exports, ingest, delivery, refresh)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            job = getattr(module, name)
            if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
                jobs[name] = job
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m pitlane", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding api_responses, export_files, championships")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(f"pitlane-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
