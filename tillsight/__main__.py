"""Command line: run the daily job, or any query, over a data folder.

    python -m tillsight daily --data /data/retail --out /reports/2025-10-01 \\
        --cashier pks-till-01 --zone Asia/Kolkata [--csv]
    python -m tillsight query category_price_range --data /data/retail --out /reports/cpr

``daily`` cleans once, replaces every report under ``--out`` and prints the
run manifest; it exits non-zero when any report failed. ``query`` writes one
query's result as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from tillsight.settings import DEFAULT_CASHIER, DEFAULT_ZONE


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillsight")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="run the daily reports job")
    d.add_argument("--data", required=True, help="folder holding pos_lines.parquet")
    d.add_argument("--out", required=True, help="folder for the report outputs")
    d.add_argument("--cashier", default=DEFAULT_CASHIER)
    d.add_argument("--zone", default=DEFAULT_ZONE)
    d.add_argument("--run-at", default=None, help="run time 'YYYY-MM-DD HH:MM:SS' (UTC); now by default")
    d.add_argument("--csv", action="store_true", help="write spreadsheet text instead of Parquet")
    qp = sub.add_parser("query", help="run one query and write its result")
    qp.add_argument("name")
    qp.add_argument("--data", required=True)
    qp.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    from tillsight.session import build_session

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "daily":
        from tillsight.plans.daily import ReportFailure, run_daily_reports
        from tillsight.sources import read_table

        run_at = dt.datetime.strptime(args.run_at, "%Y-%m-%d %H:%M:%S") if args.run_at else None
        try:
            meta = run_daily_reports(spark, read_table(spark, args.data, "pos_lines"), args.out,
                                     args.cashier, args.zone, run_at, fmt="csv" if args.csv else "parquet")
        except ReportFailure as exc:
            print(f"daily run failed: {exc}", file=sys.stderr)
            return 1
        meta.show(truncate=False)
        return 0
    from tillsight import queries

    fn = getattr(queries, args.name, None)
    if fn is None or args.name.startswith("_"):
        print(f"unknown query {args.name!r}", file=sys.stderr)
        return 2
    fn(spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
