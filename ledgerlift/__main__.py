"""Command line: run one job over a folder of tables.

    python -m ledgerlift reconcile /data/ar --show 20
    python -m ledgerlift backlog_by_customer /data/ar --out /data/reports/backlog
    python -m ledgerlift --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from ledgerlift.plans.catalog import JOBS
    from ledgerlift.session import apply_recommended_conf

    parser = argparse.ArgumentParser(prog="ledgerlift", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:34s} {(job.__doc__ or '').strip().splitlines()[0] if job.__doc__ else ''}")
        return 0
    if args.job not in JOBS or not args.root:
        parser.error("a known job name and a data folder are required")
    spark = apply_recommended_conf(SparkSession.builder.appName(f"ledgerlift {args.job}").getOrCreate())
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
