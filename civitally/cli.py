"""Run the city's performance jobs from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from civitally.catalog import BATCH_JOBS, STREAMING_JOBS
from civitally.plans import loads
from civitally.rules import Rules
from civitally.session import build_session
from civitally.sources.database import Database
from civitally.sources.exports import PublishedTable
from civitally.sources.records import Records
from civitally.sources.schemas import DEMOLITION_INSPECTIONS, LIEN_WAIVERS
from civitally.streaming.live import read_parquet_stream


def _json_file_type(config_cls: type) -> Callable[[str], object]:
    """Return an argparse type that builds ``config_cls`` from the fields in a JSON file."""

    def load_config(path: str) -> object:
        try:
            return config_cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return load_config


def _rules(args: argparse.Namespace) -> Rules:
    return replace(args.rules, start_date=args.start_date, run_date=args.run_date)


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = BATCH_JOBS[args.job]
    writes_tables = "output" in inspect.signature(job).parameters
    job_kwargs = {"output": args.output} if writes_tables else {}
    result = job(spark, args.source, _rules(args), **job_kwargs)
    if writes_tables and not args.keep_result:
        return result
    return (
        PublishedTable(spark, f"{args.output}/results/{args.job}")
        .replace(result)
        .read()
    )


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, tables = STREAMING_JOBS[args.job]
    streams = {
        table: read_parquet_stream(spark, f"{args.inbox}/{table}", table)
        for table in tables
    }
    records = Records(spark, args.source, **streams)
    live_table = job(records, f"{args.output}/live/{args.job}", _rules(args))
    if args.every:
        live_table.start(processingTime=args.every).awaitTermination()
    else:
        live_table.catch_up()
    return live_table.read()


def _load_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return loads.snapshot_database(spark, Database(**args.connection), args.output)


def _load_ledgers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = {
        DEMOLITION_INSPECTIONS: args.demolition_inspections,
        LIEN_WAIVERS: args.lien_waivers,
    }
    return loads.load_ledgers(spark, paths, args.output)


def _load_demolitions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return loads.load_demolitions(spark, args.export, args.output, args.format)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder for the stored tables"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )

    job_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    job_parser.add_argument(
        "--source", required=True, help="folder of the input tables"
    )
    job_parser.add_argument(
        "--start-date", type=date.fromisoformat, default=Rules.start_date
    )
    job_parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    job_parser.add_argument(
        "--rules",
        type=_json_file_type(Rules),
        default=Rules(),
        help="JSON file of the other rules",
    )

    parser = argparse.ArgumentParser(prog="civitally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")

    run = subparsers.add_parser("run", parents=[job_parser], help="run a batch job")
    run.add_argument("job", choices=BATCH_JOBS, metavar="job")
    run.add_argument(
        "--keep-result",
        action="store_true",
        help="store the returned rows even if the job stores tables of its own",
    )
    run.set_defaults(action=_run_batch_job)

    stream = subparsers.add_parser(
        "stream", parents=[job_parser], help="run a streaming job"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder for each stream"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.set_defaults(action=_run_streaming_job)

    database = subparsers.add_parser(
        "load-database", parents=[output_parser], help="copy the database"
    )
    database.add_argument(
        "connection", type=_json_file_type(Database), help="JSON file with the url"
    )
    database.set_defaults(action=_load_database)

    ledgers = subparsers.add_parser(
        "load-ledgers", parents=[output_parser], help="load both CSV ledgers"
    )
    ledgers.add_argument("demolition_inspections")
    ledgers.add_argument("lien_waivers")
    ledgers.set_defaults(action=_load_ledgers)

    demolitions = subparsers.add_parser(
        "load-demolitions", parents=[output_parser], help="load the open data"
    )
    demolitions.add_argument("export")
    demolitions.add_argument("--format", choices=["json", "csv"], default="json")
    demolitions.set_defaults(action=_load_demolitions)
    return parser


def _describe_jobs() -> None:
    streaming_jobs = {name: job for name, (job, _) in STREAMING_JOBS.items()}
    for command, jobs in (("run", BATCH_JOBS), ("stream", streaming_jobs)):
        for name, job in jobs.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _describe_jobs()
        return
    result = args.action(spark or build_session(), args)
    if args.show:
        result.show(args.show, truncate=80)
