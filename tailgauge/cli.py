"""Command-line interface for the daily run, individual jobs, audits and table maintenance."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tailgauge.jobs import JOBS, JOBS_BY_TOPIC
from tailgauge.plans import audit, upkeep
from tailgauge.plans.daily import run
from tailgauge.plans.monitor import summarize_monitor, publish_monitor, read_monitor
from tailgauge.plans.refresh import ImplausibleReturnsError
from tailgauge.session import build_session
from tailgauge.sources.feeds import landed_files, landing_folders, loaded_history
from tailgauge.storage.warehouse import open_tables
from tailgauge.streaming.drift import schema_drift

AUDITS = {
    "tables": audit.table_totals,
    "dates": audit.rows_by_date,
    "files": audit.loaded_files,
    "drift": schema_drift,
    "storage": upkeep.storage_report,
}
OUTPUT_HELP = (
    "new folder for the result as Parquet; without it the first rows are shown"
)


class UsageError(Exception):
    """Raised for an invalid combination of command-line arguments."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the returns fail the data quality checks."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tailgauge").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
    except ImplausibleReturnsError as error:
        print(f"Returns and fact were not refreshed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tailgauge", description="Foreign-exchange Value-at-Risk on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    daily = commands.add_parser(
        "run",
        help="bring all tables of a warehouse up to date and publish the risk monitor",
    )
    daily.add_argument("--warehouse", required=True, help="folder of the stored tables")
    daily.add_argument(
        "--landing",
        metavar="ROOT",
        help="folder that holds landing/rates and landing/positions",
    )
    daily.add_argument(
        "--history",
        metavar="DATA",
        help="data folder with rate_documents and position_lines",
    )
    daily.add_argument(
        "--landed",
        metavar="DATA",
        help="data folder with rate_files and position_files",
    )
    daily.add_argument(
        "--full",
        action="store_true",
        help="rebuild everything from these sources alone",
    )
    daily.add_argument(
        "--by-desk",
        action="store_true",
        help="also keep the positions and the fact by desk",
    )
    daily.add_argument(
        "--files-per-batch", type=int, help="take in at most this many files at a time"
    )
    daily.set_defaults(command=_run)

    job = commands.add_parser("job", help="run one job on a data folder or a warehouse")
    job.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of those that `list` shows"
    )
    job.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or a warehouse to read from",
    )
    job.add_argument("--output", help=OUTPUT_HELP)
    job.add_argument(
        "--warehouse",
        help="where a job with stored tables keeps them from one run to the next",
    )
    job.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="for jobs with a run date; now by default",
    )
    job.add_argument("--zone", help="the time zone whose calendar day is the run date")
    job.set_defaults(command=_job)

    audit_parser = commands.add_parser("audit", help="control totals of a warehouse")
    audit_parser.add_argument("by", choices=AUDITS, help="what to total by")
    audit_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    audit_parser.add_argument("--output", help=OUTPUT_HELP)
    audit_parser.set_defaults(command=_audit)

    compact = commands.add_parser(
        "compact", help="merge small files, and list the data folders no longer in use"
    )
    compact.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    compact.set_defaults(command=_compact)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def _run(arguments: argparse.Namespace) -> None:
    paths = {
        loaded_history: arguments.history,
        landed_files: arguments.landed,
        landing_folders: arguments.landing,
    }
    if not any(paths.values()):
        raise UsageError("name at least one of --landing, --history and --landed")
    spark = build_session()
    sources = [
        build_source(spark, path, arguments.files_per_batch)
        for build_source, path in paths.items()
        if path
    ]
    tables = run(
        spark,
        arguments.warehouse,
        sources,
        "full" if arguments.full else "incremental",
        arguments.by_desk,
    )
    publish_monitor(tables)
    summarize_monitor(read_monitor(tables)).show(truncate=False)


def _job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name in ("warehouse", "run_time", "zone")
        if (value := getattr(arguments, name))
    }
    if unsupported := sorted(options.keys() - job_params.keys()):
        raise UsageError(
            f"{arguments.name} takes no --{unsupported[0].replace('_', '-')}"
        )
    if "run_time" in job_params:
        options.setdefault("run_time", datetime.now(UTC))
    _write_or_show(job(build_session(), arguments.data, **options), arguments.output)


def _audit(arguments: argparse.Namespace) -> None:
    _write_or_show(
        AUDITS[arguments.by](open_tables(build_session(), arguments.warehouse)),
        arguments.output,
    )


def _compact(arguments: argparse.Namespace) -> None:
    tables = open_tables(build_session(), arguments.warehouse)
    upkeep.compact_rates(tables).orderBy("month_start", ascending=False).show()
    for table in upkeep.get_tables_to_compact(tables):
        table.compact()
    print("No longer in use:", *upkeep.find_unused_folders(tables), sep="\n")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _list(arguments: argparse.Namespace) -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}")
