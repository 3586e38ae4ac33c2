"""Run one job from the command line or with spark-submit.

    python -m salespulse <job> <tables_dir> [--output PATH [--replace]] [--format parquet|csv]
                         [--conf key=value ...]

Without --output the first rows are printed. An existing output folder is
only replaced with --replace. Settings given with --conf
(for example salespulse.as_of=2025-11-15) are applied to the session
before the job runs.
"""

from __future__ import annotations

import argparse
import sys

from salespulse import jobs
from salespulse.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, value in vars(jobs).items()
        if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__
        and name not in ("parameters",)
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salespulse", description="Run a salespulse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--replace", action="store_true", help="replace an existing output folder")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)

    settings = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"salespulse-{args.job}", conf=settings)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(50, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
