"""Command-line interface: ``python -m weighbridge COMMAND`` or ``spark-submit weighbridge/__main__.py COMMAND``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from weighbridge import plans
from weighbridge.plans.inputs import Inputs
from weighbridge.plans.publication import resume
from weighbridge.season import REPORTING_YEAR
from weighbridge.session import build_session
from weighbridge.sources.feed import PAGE_SCHEMA
from weighbridge.sources.store import DEFAULT_BUCKETS, Store
from weighbridge.streaming.activity import EditSessions, WeeklyFilings
from weighbridge.streaming.job import read_parquet_stream
from weighbridge.streaming.pages import JumpAlerts, PageIngest
from weighbridge.streaming.reports import CountySummaries, LatestReports

_REPORT_STREAMS = {
    "latest_reports": LatestReports,
    "county_summaries": CountySummaries,
    "weekly_filings": WeeklyFilings,
    "edit_sessions": EditSessions,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return batch jobs by name: the public functions in :mod:`weighbridge.plans` that take ``(spark, data_dir)``."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if not info.name.endswith("_sql")
    )
    modules = (import_module(f"{plans.__name__}.{name}") for name in module_names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = jobs()[args.job]
    options = {
        "output": args.output,
        "year": args.year,
        "run_date": args.run_date,
        "buckets": args.buckets,
    }
    job_params = inspect.signature(job).parameters
    return job(
        spark,
        args.data,
        **{name: value for name, value in options.items() if name in job_params},
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return resume(spark, args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    inputs = Inputs(spark, args.data)
    store = Store(spark, args.output)
    if args.job in _REPORT_STREAMS:
        job_type = _REPORT_STREAMS[args.job]
        schema = inputs.export.schema
        job = (
            job_type(store, args.buckets)
            if issubclass(job_type, LatestReports)
            else job_type(store)
        )
    else:
        job = (
            PageIngest(store)
            if args.job == "page_ingest"
            else JumpAlerts(store, inputs.dated)
        )
        schema = PAGE_SCHEMA
    job.start(
        read_parquet_stream(spark, args.inbox, schema), args.every
    ).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weighbridge", description="Waste and recycling analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    run_cmd = subparsers.add_parser("run", help="run a batch job")
    run_cmd.add_argument(
        "job", choices=jobs(), metavar="JOB", help="a name from the list"
    )
    run_cmd.add_argument("--data", required=True, help="folder of input tables")
    run_cmd.add_argument(
        "--output", help="folder of the tables that the job maintains, if it has any"
    )
    run_cmd.add_argument(
        "--year",
        type=int,
        default=REPORTING_YEAR,
        help="reporting year (default: %(default)s)",
    )
    run_cmd.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    run_cmd.set_defaults(action=_run)

    resume_cmd = subparsers.add_parser(
        "resume", help="finish a publication that was stopped"
    )
    resume_cmd.add_argument(
        "--output", required=True, help="folder of the published tables"
    )
    resume_cmd.set_defaults(action=_resume)

    stream_cmd = subparsers.add_parser(
        "stream", help="run a streaming job from its checkpoint"
    )
    stream_cmd.add_argument(
        "job", choices=["page_ingest", "jump_alerts", *_REPORT_STREAMS]
    )
    stream_cmd.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_cmd.add_argument(
        "--data",
        required=True,
        help="folder of input tables, for the export's schema and baselines",
    )
    stream_cmd.add_argument(
        "--output", required=True, help="folder of this job's tables and checkpoint"
    )
    stream_cmd.add_argument(
        "--every",
        help="keep running at this interval, like '5 minutes' (default: catch up and end)",
    )
    stream_cmd.set_defaults(action=_stream)

    for command in (run_cmd, stream_cmd):
        command.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_BUCKETS,
            help="parts per year of stored reports",
        )
    for command in (run_cmd, resume_cmd, stream_cmd):
        command.add_argument(
            "--result",
            help="write the whole result as Parquet to this new folder, not a preview",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "run"
        and not args.output
        and "output" in inspect.signature(jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} writes tables and needs --output")
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weighbridge").setLevel(logging.INFO)
    result_df = args.action(build_session(), args)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
