"""Command line: run a refresh job or write one report as Parquet.

    python -m orderpulse backlog-refresh --base /data/landing --out /data/published/backlog
    python -m orderpulse billing-refresh --base /data/landing --out /data/published/billing \\
        [--start-date 2026-02-20 --end-date 2026-02-20]
    python -m orderpulse report deadline_bucket_summary --base /data/landing --out /data/reports/deadlines

Usually started with spark-submit, which supplies the cluster settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from orderpulse.plans import audit_reports, backlog_history, backlog_reports, billing_reports, forecast, refresh
from orderpulse.session import build_session

REPORT_MODULES = (backlog_reports, backlog_history, billing_reports, audit_reports, forecast)


def find_report(name: str):
    """The report function called ``name`` in one of the report modules."""
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m orderpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("backlog-refresh", "billing-refresh"):
        p = sub.add_parser(command)
        p.add_argument("--base", required=True, help="landing area: one Parquet dataset per table")
        p.add_argument("--out", required=True, help="folder for the published tables")
        if command == "billing-refresh":
            p.add_argument("--start-date", type=dt.date.fromisoformat)
            p.add_argument("--end-date", type=dt.date.fromisoformat)
    p = sub.add_parser("report")
    p.add_argument("name", help="report function, e.g. deadline_bucket_summary")
    p.add_argument("--base", required=True)
    p.add_argument("--out", required=True, help="folder for the report as Parquet")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    if args.command == "backlog-refresh":
        refresh.order_backlog_refresh(spark, args.base, out=args.out)
    elif args.command == "billing-refresh":
        refresh.intraday_billing_refresh(
            spark, args.base, out=args.out, start_date=args.start_date, end_date=args.end_date
        )
    else:
        find_report(args.name)(spark, args.base).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
