"""CLI entry point. Run `python -m loadsluice --help`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from loadsluice.catalog import discover_batch_jobs, get_job_summary
from loadsluice.plans.landed import gate_landing_folder, scan_landing_folder
from loadsluice.plans.onboarding import review_spec_files
from loadsluice.plans.revisions import release_quarantined_loads
from loadsluice.session import SUGGESTED_SETTINGS
from loadsluice.sources import read_inputs
from loadsluice.sources.tables import read_specs
from loadsluice.store import Store
from loadsluice.streaming import notices, payloads
from loadsluice.streaming.job import read_stream
from loadsluice.validation.reconcile import TOLERANCE_PCT

STREAM_JOBS = {
    job.__name__: job
    for job in (
        notices.continuous_gate,
        notices.continuous_ingest,
        notices.daily_arrivals,
        notices.load_completeness,
        payloads.claim_intake,
        payloads.duplicate_alerts,
        payloads.early_reconciliation,
        payloads.plant_totals,
    )
}


def main(argv: list[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for command, jobs in (("run", discover_batch_jobs()), ("stream", STREAM_JOBS)):
            for name, job in jobs.items():
                print(f"{command} {name}\n    {get_job_summary(job)}")
        return
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"loadsluice {args.command}")
        .config(map=SUGGESTED_SETTINGS)
        .getOrCreate()
    )
    result_df = args.action(spark, args)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_batch_jobs()[args.job]
    if ("output" in inspect.signature(job).parameters) != bool(args.output):
        raise SystemExit(
            f"{args.job} {'takes no' if args.output else 'needs an'} output folder"
        )
    return (
        job(spark, args.input, output=args.output)
        if args.output
        else job(spark, args.input)
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = scan_landing_folder if args.scan_only else gate_landing_folder
    return job(spark, args.landing, args.output, read_specs(spark, args.config))


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    landing_folders = dict(landing.split("=", 1) for landing in args.landing)
    streams = {
        table: read_stream(spark, folder, table)
        for table, folder in landing_folders.items()
    }
    job = STREAM_JOBS[args.job](
        read_inputs(spark, args.input).with_tables(**streams), args.output
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
    return job.result()


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return release_quarantined_loads(
        read_inputs(spark, args.input), args.output, args.tolerance
    ).drop("causes")


def _review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return review_spec_files(read_inputs(spark, args.input), args.drafts)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    snapshot = Store(spark, args.output).compact_into(args.target).snapshot()
    row_counts = [
        (table.name, snapshot.read(table).count()) for table in snapshot.tables
    ]
    return spark.createDataFrame(row_counts, "table string, n_rows bigint")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadsluice")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    folder_help = {
        "input": "the folder of raw tables and specs",
        "config": "the folder of specs",
        "landing": "the folder in which files are delivered",
        "output": "the folder in which the job keeps its tables",
        "drafts": "a folder of edited spec files",
        "target": "a new folder",
    }

    def add_command(
        name: str, help_text: str, action, jobs, *folder_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        if jobs:
            subparser.add_argument(
                "job", choices=jobs, metavar="job", help="see `loadsluice list`"
            )
        for folder in folder_args:
            subparser.add_argument(folder, help=folder_help[folder])
        subparser.add_argument(
            "--result", help="write the whole result to this new Parquet folder"
        )
        return subparser

    run_parser = add_command(
        "run", "run a batch job", _run, discover_batch_jobs(), "input"
    )
    run_parser.add_argument("output", nargs="?", help=folder_help["output"])
    land_parser = add_command(
        "land", "gate delivered files", _land, None, "config", "landing", "output"
    )
    land_parser.add_argument(
        "--scan-only", action="store_true", help="validate new files one by one"
    )
    stream_parser = add_command(
        "stream", "run a streaming job", _stream, STREAM_JOBS, "input", "output"
    )
    stream_parser.add_argument(
        "--landing", action="append", required=True, metavar="TABLE=FOLDER"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    release_parser = add_command(
        "release",
        "judge held loads by today's specs",
        _release,
        None,
        "input",
        "output",
    )
    release_parser.add_argument(
        "--tolerance", type=float, default=TOLERANCE_PCT, metavar="PERCENT"
    )
    add_command(
        "review",
        "check spec files before they go live",
        _review,
        None,
        "input",
        "drafts",
    )
    add_command(
        "compact", "copy what readers still see", _compact, None, "output", "target"
    )
    return parser


if __name__ == "__main__":
    main()
