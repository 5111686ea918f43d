"""Command line: ``python -m logweave <command> ...`` (or via ``spark-submit``).

Commands
--------
report TABLES [--as-of T] [--out DIR]
    Write the analysis report for ``as_of`` as JSON; print its path.
export TABLES OUT [--as-of T] [--hours H]
    Export the range's rows to CSV with a header; print the row count.
dashboard TABLES [--as-of T] [--hours H]
    Print every dashboard panel for the range.
ingest LINES STORE QUARANTINE --batch-id ID
    Load a landed-lines Parquet dataset into the store; print the counts.
ingest-text STORE QUARANTINE --batch-id ID FILE_OR_DIR...
    Load plain text log files into the store; print the counts.
compact STORE TARGET [--partitions N]
    Rewrite a store clustered by time into a new location.
rebuild-day LINES STORE --day DATE
    Replace one UTC day of a store with what a landed-lines dataset says; print its rows.
stream-ingest LANDING STORE QUARANTINE METRICS CHECKPOINT [--trigger T]
    Run the streaming ingest of landed line files until stopped.
tail LIVE_DIR STORE QUARANTINE CHECKPOINT [--glob PATTERN] [--trigger T]
    Tail growing text files into the store until stopped.
archive LIVE_DIR ARCHIVE CHECKPOINT [--glob PATTERN] [--trigger T]
    Copy every completed line of growing text files to the archive until stopped.

``TABLES`` is a folder of ``<table>.parquet`` datasets; times are ISO-8601
and read as UTC when they carry no offset.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from logweave.plans.defaults import DAY_HOURS, DASHBOARD_HOURS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logweave", description="Application-log analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)

    def as_of(p):
        p.add_argument("--as-of", default=None, help="report instant (default: now)")

    p = commands.add_parser("report")
    p.add_argument("tables")
    as_of(p)
    p.add_argument("--out", required=True)

    p = commands.add_parser("export")
    p.add_argument("tables")
    p.add_argument("out")
    as_of(p)
    p.add_argument("--hours", type=float, default=DAY_HOURS)

    p = commands.add_parser("dashboard")
    p.add_argument("tables")
    as_of(p)
    p.add_argument("--hours", type=float, default=DASHBOARD_HOURS)

    p = commands.add_parser("ingest")
    for name in ("lines", "store", "quarantine"):
        p.add_argument(name)
    p.add_argument("--batch-id", required=True)

    p = commands.add_parser("ingest-text")
    p.add_argument("store")
    p.add_argument("quarantine")
    p.add_argument("--batch-id", required=True)
    p.add_argument("paths", nargs="+")

    p = commands.add_parser("compact")
    p.add_argument("store")
    p.add_argument("target")
    p.add_argument("--partitions", type=int, default=None)

    p = commands.add_parser("rebuild-day")
    p.add_argument("lines")
    p.add_argument("store")
    p.add_argument("--day", type=dt.date.fromisoformat, required=True)

    p = commands.add_parser("stream-ingest")
    for name in ("landing", "store", "quarantine", "metrics", "checkpoint"):
        p.add_argument(name)
    p.add_argument("--trigger", default="3 seconds")

    p = commands.add_parser("tail")
    for name in ("live_dir", "store", "quarantine", "checkpoint"):
        p.add_argument(name)
    p.add_argument("--glob", default="*")
    p.add_argument("--trigger", default="3 seconds")

    p = commands.add_parser("archive")
    for name in ("live_dir", "archive", "checkpoint"):
        p.add_argument(name)
    p.add_argument("--glob", default="*")
    p.add_argument("--trigger", default="5 seconds")
    return parser


def _moment(text: str | None) -> dt.datetime:
    from logweave.functions.timecols import UTC, as_utc

    return as_utc(text) if text else dt.datetime.now(UTC).replace(microsecond=0)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logweave-{args.command}").getOrCreate()
    from logweave.session import configure

    configure(spark)

    if args.command == "report":
        from logweave.plans.report_jobs import generate_report
        from logweave.sources.tables import read_log_records, table_path
        from logweave.sources.exports import report_name

        logs = read_log_records(spark, table_path(args.tables, "log_records"))
        moment = _moment(args.as_of)
        generate_report(spark, logs, args.out, moment).collect()
        print(f"{args.out.rstrip('/')}/{report_name(moment)}")
    elif args.command == "export":
        from logweave.operators.filters import lookback, project_logs
        from logweave.sources.exports import export_csv
        from logweave.sources.tables import read_log_records, table_path

        logs = read_log_records(spark, table_path(args.tables, "log_records"))
        print(export_csv(project_logs(lookback(logs, _moment(args.as_of), args.hours)), args.out))
    elif args.command == "dashboard":
        from logweave.plans.dashboard import dashboard
        from logweave.sources.tables import read_log_records, table_path

        logs = read_log_records(spark, table_path(args.tables, "log_records"))
        for name, panel in dashboard(logs, _moment(args.as_of), args.hours).items():
            print(f"== {name}")
            panel.show(50, truncate=False)
    elif args.command == "ingest":
        from logweave.plans.ingest import ingest_lines
        from logweave.sources.tables import read_log_lines

        result = ingest_lines(read_log_lines(spark, args.lines), args.store, args.quarantine, args.batch_id)
        print(f"written={result.written} rejected={result.rejected}")
    elif args.command == "ingest-text":
        from logweave.plans.ingest import ingest_text_files

        result = ingest_text_files(spark, args.paths, args.store, args.quarantine, args.batch_id)
        print(f"written={result.written} rejected={result.rejected}")
    elif args.command == "compact":
        from logweave.sources.store import compact_log_store, read_log_store, store_batches

        compact_log_store(
            read_log_store(spark, args.store), args.target, args.partitions, batches=store_batches(spark, args.store)
        )
    elif args.command == "rebuild-day":
        from logweave.plans.ingest import rebuild_day
        from logweave.sources.tables import read_log_lines

        print(f"written={rebuild_day(read_log_lines(spark, args.lines), args.store, args.day)}")
    elif args.command == "stream-ingest":
        from logweave.streaming.ingest import start_line_ingest

        start_line_ingest(
            spark, args.landing, args.store, args.quarantine, args.metrics, args.checkpoint, args.trigger
        ).awaitTermination()
    elif args.command == "tail":
        from logweave.streaming.growing import start_tail_text_ingest

        start_tail_text_ingest(
            spark, args.live_dir, args.store, args.quarantine, args.checkpoint, args.glob, args.trigger
        ).awaitTermination()
    elif args.command == "archive":
        from logweave.streaming.growing import start_tail_text_archive

        start_tail_text_archive(
            spark, args.live_dir, args.archive, args.checkpoint, args.glob, args.trigger
        ).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
