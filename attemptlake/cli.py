"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Summaries are printed as JSON lines, and the exit status is 1 if a day, batch or request failed.
Secrets are read from environment variables so that they never appear in the process list.
"""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from attemptlake import schema
from attemptlake.files import Folder
from attemptlake.operators.calendar import ALL_DAYS, DayRange, filter_by_days
from attemptlake.plans import daily, extract, load, quarantine, reporting
from attemptlake.queries.catalog import all_queries
from attemptlake.session import build_session
from attemptlake.sinks.database import Database, DatabaseTable
from attemptlake.sinks.lake import Lake
from attemptlake.sources.api import ApiAccess, HttpTransport, build_range_requests
from attemptlake.sources.tables import read_landed
from attemptlake.streaming import metrics, students
from attemptlake.streaming.ingest import IngestJob

CLIENT_KEY_VARIABLE = "ATTEMPTLAKE_CLIENT_KEY"
PASSWORD_VARIABLE = "ATTEMPTLAKE_DB_PASSWORD"


def _create_metrics_job(
    lake: Lake, folder: str, args: argparse.Namespace
) -> metrics.DailyMetricsJob:
    """Create the metrics job. Metrics are incremental, so history is pinned at the first start."""
    job_folder = Folder(lake.spark, folder)
    if not job_folder.has("history_before"):
        job_folder.write_text("history_before", str(lake.attempts.next_commit()))
    history_df = lake.attempts.read(before=int(job_folder.read_text("history_before")))
    return metrics.DailyMetricsJob(lake.spark, folder, history_df)


STREAMS = {
    "ingest": lambda lake, folder, _: IngestJob(
        lake.spark, folder, lake.attempts, lambda: reporting.follow_loads(lake)
    ),
    "metrics": _create_metrics_job,
    "report": lambda lake, folder, args: metrics.DailyReportJob(
        lake.spark, folder, state_partitions=args.state_partitions
    ),
    "rejects": lambda lake, folder, _: metrics.RejectMonitorJob(lake.spark, folder),
    "active-users": lambda lake, folder, _: metrics.ActiveUsersJob(lake.spark, folder),
    "sessions": lambda lake, folder, _: students.StudySessionsJob(lake.spark, folder),
    "struggles": lambda lake, folder, args: students.StruggleAlertsJob(
        lake.spark, folder, buckets=args.state_partitions
    ),
    "untested": lambda lake, folder, _: students.UntestedSubmitsJob(lake.spark, folder),
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--lake": {"help": "the folder that holds the written tables"},
    "--first": {**_DATE_OPTION, "help": "the first day of the range"},
    "--last": {**_DATE_OPTION, "help": "the last day of the range"},
    "--run-date": {
        **_DATE_OPTION,
        "help": "the run deals with the day before; today by default",
    },
    "--url": {
        "help": f"the API's address; the key is taken from {CLIENT_KEY_VARIABLE}"
    },
    "--client": {"action": "append", "help": "an API account; may be repeated"},
    "--slice-minutes": {
        "type": float,
        "default": 60,
        "help": "the time that one request covers",
    },
    "--responses": {
        "help": "saved API responses, instead of those extracted into the lake"
    },
    "--attempts": {"help": "stored attempts with their ids"},
    "--sheet": {"help": "the report sheet so far"},
    "--raw": {"help": "raw records"},
    "--staged": {"help": "validated batches"},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of input files",
    },
    "--jdbc-url": {
        "help": f"the database; its password is taken from {PASSWORD_VARIABLE}"
    },
    "--jdbc-user": {"help": "the database user"},
    "--job": {"choices": STREAMS, "help": "the streaming job"},
    "--landing": {"help": "the folder in which deliveries land"},
    "--every-seconds": {
        "type": float,
        "help": "keep running; by default catch up and stop",
    },
    "--state-partitions": {
        "type": int,
        "help": "for report and struggles; fixed at first start",
    },
    "--rows-per-file": {
        "type": int,
        "default": 1_000_000,
        "help": "the most rows in one file",
    },
    "--name": {"help": "the query; without it, all are listed"},
    "--data": {"help": "the folder that holds the input tables"},
    "--out": {"help": "a new folder to write to"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("attemptlake").setLevel(logging.INFO)
    try:
        return 0 if args.handler(build_session(), args) else 1
    except ValueError as error:
        print(f"attemptlake: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="attemptlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag in f"{required} {optional}".split():
            subparser.add_argument(
                flag, required=flag in required.split(), **_OPTIONS[flag]
            )

    add_command("import", _import, "--lake --attempts", "--sheet --format")
    add_command(
        "extract", _extract, "--lake --url --client --first --last", "--slice-minutes"
    )
    run_flags = "--responses --format --jdbc-url --jdbc-user"
    add_command(
        "daily",
        _daily,
        "--lake",
        f"--run-date --url --client --slice-minutes {run_flags}",
    )
    add_command("backfill", _backfill, "--lake", f"--first --last {run_flags}")
    add_command("ingest", _ingest, "--lake --raw", "--format")
    add_command("recover", _recover, "--lake")
    add_command("load", _load, "--lake --staged", "--format")
    add_command("compact", _compact, "--lake", "--rows-per-file")
    add_command("deliver", _deliver, "--lake --jdbc-url", "--jdbc-user --first --last")
    add_command("dashboard", _dashboard, "--lake", "--first --last")
    add_command("export", _export, "--lake --out")
    add_command(
        "stream",
        _stream,
        "--lake --job --landing",
        "--every-seconds --state-partitions",
    )
    add_command("query", _query, "", "--name --data --out")
    return parser


def _import(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Initialize a lake from existing attempts and an optional report sheet."""
    lake = Lake(spark, args.lake)
    history_df = read_landed(
        spark, args.attempts, schema.STORED_ATTEMPT_SCHEMA, args.format
    )
    lake.attempts.create()
    lake.attempts.import_history(history_df)
    if args.sheet:
        lake.sheet.seed(
            read_landed(spark, args.sheet, schema.SHEET_ROW_SCHEMA, args.format)
        )
    _print_summary({"stored_cnt": lake.attempts.totals().row_cnt})
    return True


def _extract(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fetch a date range from the API."""
    return _fetch_days(Lake(spark, args.lake), DayRange(args.first, args.last), args)


def _daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the daily job, first fetching the day's data if an API URL is given."""
    lake = Lake(spark, args.lake)
    run_date = args.run_date or date.today()
    day = DayRange.day_before(run_date)
    if args.url:
        _fetch_days(lake, day, args)
    summary = daily.run_daily(
        _read_responses(lake, args),
        lake,
        run_date,
        database=_get_database_table(spark, args),
    )
    _print_summary(asdict(summary))
    return summary.is_finished


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the daily job for every requested day that isn't finished."""
    lake = Lake(spark, args.lake)
    days = DayRange(args.first, args.last)
    summaries = daily.backfill(
        _read_responses(lake, args),
        lake,
        days,
        database=_get_database_table(spark, args),
    )
    for summary in summaries:
        _print_summary(asdict(summary))
    return all(summary.is_finished for summary in summaries)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate, quarantine and load raw records."""
    raw_df = read_landed(spark, args.raw, schema.RAW_RECORD_SCHEMA, args.format)
    return _report_load_result(load.ingest_raw(raw_df, Lake(spark, args.lake)))


def _recover(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Repair and load quarantined records that only have formatting errors."""
    return _report_load_result(quarantine.recover(Lake(spark, args.lake)))


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load validated batches."""
    staged_df = read_landed(
        spark, args.staged, schema.STAGED_ATTEMPT_SCHEMA, args.format
    )
    return _report_load_result(load.load_batches(staged_df, Lake(spark, args.lake)))


def _compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact the small files that loads have written to the attempts table."""
    _print_summary(
        {"rewritten": Lake(spark, args.lake).attempts.compact(args.rows_per_file)}
    )
    return True


def _deliver(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy the stored attempts to a relational database, one day per transaction."""
    stored_df = filter_by_days(
        Lake(spark, args.lake).attempts.read(), DayRange(args.first, args.last)
    )
    batches_df = stored_df.withColumnsRenamed({"dt": "batch_date", "id": "src_pos"})
    return _report_load_result(
        load.deliver_batches(batches_df, _get_database_table(spark, args))
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Incrementally refresh the dashboard cards, both unfiltered and for a date range."""
    filters = {"all": ALL_DAYS, "range": DayRange(args.first, args.last)}
    reporting.follow_loads(Lake(spark, args.lake), filters)
    return True


def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the report sheet as CSV."""
    Lake(spark, args.lake).sheet.export_csv(args.out)
    return True


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job, storing its checkpoints and tables in the lake."""
    lake = Lake(spark, args.lake)
    job = STREAMS[args.job](lake, lake.path(f"streams/{args.job}"), args)
    trigger_interval = (
        timedelta(seconds=args.every_seconds) if args.every_seconds else None
    )
    job.start(job.read_landing(args.landing), trigger_interval).awaitTermination()
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query on a data folder, and show or write its result."""
    queries = all_queries()
    if args.name not in queries or not args.data:
        for name, query in queries.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return args.name is None
    result_df = queries[args.name](spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)
    return True


def _fetch_days(lake: Lake, days: DayRange, args: argparse.Namespace) -> bool:
    api_config = ApiAccess(os.environ.get(CLIENT_KEY_VARIABLE, ""))
    slice_duration = timedelta(minutes=args.slice_minutes)
    requests_df = build_range_requests(
        lake.spark, args.client, days.start, days.end, slice_duration
    )
    result = extract.extract(requests_df, HttpTransport(args.url), api_config, lake)
    _print_summary({"unanswered_cnt": result.unanswered_cnt})
    return not result.unanswered_cnt


def _get_database_table(
    spark: SparkSession, args: argparse.Namespace
) -> DatabaseTable | None:
    database = Database(
        args.jdbc_url, args.jdbc_user, os.environ.get(PASSWORD_VARIABLE)
    )
    return DatabaseTable(spark, database) if args.jdbc_url else None


def _read_responses(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.responses:
        return read_landed(
            lake.spark, args.responses, schema.API_RESPONSE_SCHEMA, args.format
        )
    return lake.responses.read()


def _report_load_result(result: load.Load) -> bool:
    _print_summary(asdict(result))
    return not result.refused


def _print_summary(summary: dict) -> None:
    print(json.dumps(summary, default=str))
