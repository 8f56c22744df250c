"""Command line: ``python -m tillhub`` (or ``spark-submit tillhub/__main__.py``).

    python -m tillhub list
    python -m tillhub report customer_transactions --tables /lake/tables --out /lake/reports/ct-2025-02
    python -m tillhub retail-run --landing /lake/landing/retail_sales --work /lake/runs/2025-02 \\
        --table /lake/tables/customers --hub /lake/hub [--stop-on-failure]

``report`` runs one ``run_<name>`` job over a folder of Parquet tables and
writes its result as Parquet to a new folder. ``retail-run`` runs the monthly
batch and prints its quality report.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillhub.plans import customers as customer_jobs
from tillhub.plans import metadata as metadata_jobs
from tillhub.plans import retail_run
from tillhub.plans import sales as sales_jobs


def report_jobs() -> dict:
    """Every report job, by name."""
    jobs = {}
    for module in (sales_jobs, customer_jobs, metadata_jobs):
        for attr in dir(module):
            if attr.startswith("run_"):
                jobs[attr[4:]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillhub")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report jobs")
    rep = sub.add_parser("report", help="run one report job")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    rep.add_argument("--out", required=True, help="new folder for the result")
    run = sub.add_parser("retail-run", help="run the monthly batch")
    run.add_argument("--landing", required=True)
    run.add_argument("--work", required=True, help="new folder for this run's staging and snapshot")
    run.add_argument("--table", required=True, help="versioned customer table")
    run.add_argument("--hub", required=True)
    run.add_argument("--stop-on-failure", action="store_true")
    run.add_argument("--no-line-breaks", action="store_true", help="no value holds a line break, so split large files")
    args = parser.parse_args(argv)

    jobs = report_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    spark = SparkSession.builder.appName(f"tillhub-{args.command}").getOrCreate()
    if args.command == "report":
        if args.name not in jobs:
            parser.error(f"unknown report {args.name!r}; see 'list'")
        jobs[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return 0
    result = retail_run.run_retail(
        spark,
        args.landing,
        f"{args.work.rstrip('/')}/staging",
        args.table,
        f"{args.work.rstrip('/')}/snapshot",
        args.hub,
        on_failure="raise" if args.stop_on_failure else "continue",
        multiline=not args.no_line_breaks,
    )
    result.report.show(truncate=False)
    print(f"stored version {result.version}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
