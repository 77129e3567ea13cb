"""Command line for the deployed jobs.

    python -m cardlake.cli raw-to-silver --landing PATH --lake PATH [--run-id ID --ingested-at TS]
    python -m cardlake.cli labels-to-silver --landing PATH --output PATH [--run-id ID --ingested-at TS]
    python -m cardlake.cli refresh --landing PATH --lake PATH [--database NAME] [--run-id ID --ingested-at TS]

Without ``--run-id`` a new random run id and the current instant are used.  Each
command prints the table names and row counts it wrote.
"""

from __future__ import annotations

import argparse
import sys

from cardlake.plans import jobs
from cardlake.session import RunIdentity, cluster_session


def _run(args: argparse.Namespace) -> RunIdentity:
    if args.run_id:
        if not args.ingested_at:
            raise SystemExit("--ingested-at is required with --run-id")
        return RunIdentity.of(args.run_id, args.ingested_at)
    return RunIdentity.new()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("raw-to-silver", "labels-to-silver", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True, help="folder holding the raw feeds as Parquet tables")
        p.add_argument("--run-id")
        p.add_argument("--ingested-at", help="ISO instant, for example 2024-06-01T02:00:00Z")
        if name == "labels-to-silver":
            p.add_argument("--output", required=True, help="silver label table location")
        else:
            p.add_argument("--lake", required=True, help="lake root for silver, quarantine and gold")
        if name == "refresh":
            p.add_argument("--database", default=jobs.DEFAULT_DATABASE)
    args = parser.parse_args(argv)
    spark = cluster_session(f"cardlake-{args.command}")
    run = _run(args)
    if args.command == "raw-to-silver":
        out = jobs.raw_to_silver_job(spark, args.landing, args.lake, run)
    elif args.command == "labels-to-silver":
        out = jobs.fraud_labels_to_silver_job(spark, args.landing, args.output, run)
    else:
        out = jobs.end_to_end_refresh_job(spark, args.landing, args.lake, args.database, run)
    for row in out.collect():
        print(f"{row['table_name']}\t{row['row_count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
