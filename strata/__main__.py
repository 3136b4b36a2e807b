"""Command line: run one day's load, or any job over a data folder.

    python -m strata daily-run --lines LINES --date 2025-09-14 --out ROOT \\
        --bronze B --silver S --dim-student DS --dim-course DC --fact F
    python -m strata job NAME --data FOLDER [--output PATH] [--show N]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import stages
from strata.queries import analysis, cleaning, enrolments, ingest, jobs, merges, monitoring, report

JOB_MODULES = (ingest, cleaning, merges, report, jobs, monitoring, enrolments, analysis)


def find_job(name: str):
    """The job function called ``name`` in the query modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="land one day's export lines and load bronze, silver and gold")
    run.add_argument("--lines", required=True, help="Parquet table of export lines (file_name, line_no, line)")
    run.add_argument("--date", required=True, help="batch date, yyyy-MM-dd")
    run.add_argument("--out", required=True, help="folder for new table versions, landing, audit and run log")
    for table in stages.TABLES:
        run.add_argument(f"--{table.replace('_', '-')}", required=True, help=f"current {table} table")
    job = sub.add_parser("job", help="run one job over a folder of <table>.parquet files")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--output", help="write the result here as Parquet")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata {args.command}").getOrCreate()
    if args.command == "daily-run":
        layout = stages.Layout(
            out_root=args.out,
            **{t: getattr(args, t) for t in stages.TABLES},
        )
        lines = spark.read.parquet(args.lines)
        results = stages.daily_run(spark, lines, layout, args.date)
        for r in results:
            print(f"{r.stage}: {'ok' if r.ok else 'FAILED'} {r.counts} {r.detail}")
        print({t: getattr(layout, t) for t in stages.TABLES})
        return 0 if all(r.ok for r in results) else 1
    df = find_job(args.name)(spark, args.data)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
