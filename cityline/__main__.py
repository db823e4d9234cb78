"""Run one job from the command line and print its result.

    python -m cityline analytics.top_problems_by_borough /data/tables
    python -m cityline staging_audit.staging_validation_report /data/tables --rows 50

The job is named as ``<module>.<function>`` under ``cityline.plans``; it is
called with ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cityline", description="Run a cityline job over a folder of Parquet tables.")
    parser.add_argument("job", help="module.function under cityline.plans, e.g. analytics.requests_by_borough")
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"cityline.plans.{module_name}"), func_name)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
