"""Command line: ``python -m hedonic report --input ROOT --output OUT``, or with
``--csv FILES`` in place of ``--input`` for headed CSV files of sales."""

from __future__ import annotations

import argparse

from hedonic.plans.report import as_sales_table, findings, write_report
from hedonic.session import build_session, scratch_path
from hedonic.sources.csv_files import read_csv
from hedonic.sources.tables import SALE_CSV_SCHEMA


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hedonic")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write the four analyses as single CSV files")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder (or URI) holding house_sales.parquet")
    source.add_argument("--csv", help="headed CSV files with the 21 sale columns")
    rep.add_argument("--output", required=True, help="folder (or URI) to write q1..q4 under")
    rep.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("hedonic-report", args.master)
    root = args.input or as_sales_table(read_csv(spark, args.csv, SALE_CSV_SCHEMA),
                                        scratch_path(spark, "csv_input"))
    write_report(spark, root, args.output).show()
    findings(spark, root).show(truncate=False)


if __name__ == "__main__":
    main()
