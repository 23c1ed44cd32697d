"""Run a report from the command line (or ``spark-submit``).

    python -m shelfmark list
    python -m shelfmark run circ_transactions --tables s3://bucket/library --out s3://bucket/reports/circ

``run`` executes the report's standard run over the table folder and writes
the result as Parquet (or CSV with ``--format csv``); nothing is collected to
the driver.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from shelfmark.session import build_session
from shelfmark.sources.csv_sink import export_csv

REPORT_MODULES = (
    "shelfmark.operators.catalog", "shelfmark.operators.items", "shelfmark.operators.patrons",
    "shelfmark.operators.circulation", "shelfmark.operators.lending", "shelfmark.operators.snapshots",
    "shelfmark.operators.analytics", "shelfmark.operators.loans", "shelfmark.operators.clean_up", "shelfmark.operators.planning",
    "shelfmark.operators.reference_data", "shelfmark.sources.loader",
    "shelfmark.sources.log_store", "shelfmark.jobs.exports",
)


def standard_runs() -> dict:
    """Report name to its standard run, found in the report modules."""
    runs = {}
    for path in REPORT_MODULES:
        module = importlib.import_module(path)
        for attr in dir(module):
            if attr.startswith("run_"):
                runs[attr[4:]] = getattr(module, attr)
    return runs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfmark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per table")
    run.add_argument("--out", required=True, help="output folder, replaced if it exists")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    runs = standard_runs()
    if args.command == "list":
        print("\n".join(sorted(runs)))
        return 0
    if args.report not in runs:
        parser.error(f"unknown report {args.report!r}")
    spark = build_session()
    df = runs[args.report](spark, args.tables)
    if args.format == "csv":
        export_csv(df, args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
