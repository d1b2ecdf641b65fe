"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit aerobook/__main__.py JOB TABLES_DIR OUTPUT_DIR
    python -m aerobook JOB TABLES_DIR OUTPUT_DIR      (local session)

JOB is the name of a function in ``aerobook.jobs`` (for example
``reserve_seats`` or ``find_flights``); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from aerobook import jobs

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerobook", description="Run an airline booking job on Spark.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output_dir", nargs="?", help="where the result is written as Parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from aerobook import jobs
    from aerobook.session import build_session

    spark = build_session()
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
