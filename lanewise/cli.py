"""Command-line interface to run the study, generate reports, load files or stream the live feed."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from lanewise.jobs.backfill import backfill_from_files
from lanewise.jobs.corrections import CorrectedReadings
from lanewise.jobs.data_folder import build_data_folder
from lanewise.jobs.day_totals import DayTotals
from lanewise.jobs.incremental import IncrementalJob
from lanewise.jobs.inferred import InferredSchemaLoad
from lanewise.jobs.ingest import ReadingFileLoad
from lanewise.jobs.register import refresh_register
from lanewise.jobs.speed_study import run_speed_study
from lanewise.jobs.study import run_study
from lanewise.models import speed
from lanewise.operators.errors import regression_metrics
from lanewise.plans.catalog import REPORTS
from lanewise.schema import DEFAULT_CUTOFF, DEFAULT_YEAR
from lanewise.session import get_session
from lanewise.sources.files import read_deliveries
from lanewise.streaming.congestion import SiteCongestion
from lanewise.streaming.failures import DeviceHealth, FailureAlerts
from lanewise.streaming.feed import start_stream, stream_deliveries, stream_readings
from lanewise.streaming.ingest import FileIngest
from lanewise.streaming.volume import ForecastDeviation, HourlyTrend

_STREAMING_JOBS = {
    "file-ingest": FileIngest,
    "corrected-readings": CorrectedReadings,
    "day-totals": DayTotals,
    "hourly-trend": HourlyTrend,
    "device-health": DeviceHealth,
    "failure-alerts": FailureAlerts,
    "site-congestion": SiteCongestion,
    "forecast-deviation": ForecastDeviation,
}
_RAW_FILES_HELP = "a folder of raw files, or a .parquet table that holds them"
_REPORT_OPTIONS = ("label", "inputs", "measures", "replicas")


def _get_doc_summary(obj: object) -> str:
    return obj.__doc__.splitlines()[0]


def _run_study_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the whole study, from raw files to stored reports."""
    inputs = (args.readings, args.locations, args.boundaries)
    summary_df = run_study(spark, *inputs, args.output, args.year)
    summary_df.show(truncate=False)


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a data folder for the reports from raw files."""
    tables = build_data_folder(
        spark, args.readings, args.locations, args.boundaries, args.output
    )
    for name, table in tables.items():
        print(f"{name}: {table.count()} rows")


def _run_report_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a report from the tables in a data folder."""
    build_report = REPORTS[args.name]
    supported = inspect.signature(build_report).parameters.keys()
    provided = {
        option for option in _REPORT_OPTIONS if getattr(args, option) is not None
    }
    if unsupported := provided - supported:
        raise SystemExit(f"The report {args.name} has no option --{min(unsupported)}")
    options = provided | (supported & {"year", "cutoff"})
    report = build_report(
        spark, args.data, **{option: getattr(args, option) for option in options}
    )
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(truncate=40)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new CSV exports into a store."""
    loader = (InferredSchemaLoad if args.infer_types else ReadingFileLoad)(
        spark, args.store
    )
    readings = loader.apply(read_deliveries(spark, args.files))
    print(
        f"{readings.count()} readings stored, {loader.quarantine().count()} lines in quarantine"
    )


def _run_backfill_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill measurements missing from the feed using the downloaded logs."""
    files = read_deliveries(spark, args.files)
    feed = spark.read.parquet(args.feed)
    print(f"{backfill_from_files(files, feed, args.store).count()} measurements stored")


def _run_speed_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and evaluate the linear speed model on standalone CSV files."""
    model_options = (args.label, args.features, args.outliers)
    regression_metrics(
        run_speed_study(spark, args.files, args.output, *model_options)
    ).show()


def _run_register_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge survey sheets into the site register, leaving one row per site."""
    refreshed = refresh_register(spark, args.register, args.sheets, args.output)
    refreshed.groupBy("source").count().orderBy("source").show()


def _create_streaming_job(
    spark: SparkSession, args: argparse.Namespace
) -> IncrementalJob:
    job_class = _STREAMING_JOBS[args.job]
    if job_class is SiteCongestion:
        locations = spark.read.parquet(args.locations)
        return SiteCongestion(spark, args.store, args.year, locations=locations)
    if job_class is ForecastDeviation:
        job = ForecastDeviation(spark, args.store, args.year, args.cutoff)
        job.learn(spark.read.parquet(args.history))
        return job
    return job_class(spark, args.store, args.year)


def _run_follow_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a stored table as files land in a folder."""
    job = _create_streaming_job(spark, args)
    read_stream = stream_deliveries if isinstance(job, FileIngest) else stream_readings
    start_stream(job, read_stream(spark, args.feed), args.every).awaitTermination()
    if job.has_started():
        job.result().show(truncate=40)
    else:
        print(f"Nothing has arrived in {args.feed} yet")


def _add_year_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--year", type=int, default=DEFAULT_YEAR, help="the year of the readings"
    )


def _add_cutoff_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=DEFAULT_CUTOFF,
        help="the first forecast day",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanewise", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    study = add_command("study", _run_study_command)
    tables = add_command("tables", _tables)
    for raw_input_parser in (study, tables):
        for flag in ("--readings", "--locations", "--boundaries"):
            raw_input_parser.add_argument(flag, required=True, help=_RAW_FILES_HELP)
        raw_input_parser.add_argument(
            "--output", required=True, help="the folder to write to"
        )
    _add_year_argument(study)

    report = add_command("report", _run_report_command)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="see the list command"
    )
    report.add_argument(
        "--data", required=True, help="the folder with the Parquet tables"
    )
    report.add_argument(
        "--output", help="a new folder to write to, in place of showing rows"
    )
    report.add_argument("--label", help="the column that compare_regressors predicts")
    report.add_argument("--inputs", nargs="+", help="the columns that it predicts from")
    report.add_argument(
        "--measures", nargs="+", help="the columns that outlier reports examine"
    )
    report.add_argument(
        "--replicas", type=int, help="the tasks that train the LSTM at once"
    )
    _add_year_argument(report)
    _add_cutoff_argument(report)

    load = add_command("load", _load)
    backfill = add_command("backfill", _run_backfill_command)
    for ingest_parser in (load, backfill):
        ingest_parser.add_argument("--files", required=True, help=_RAW_FILES_HELP)
        ingest_parser.add_argument(
            "--store", required=True, help="the folder for the stored tables"
        )
    backfill.add_argument(
        "--feed", required=True, help="the Parquet table of live readings"
    )
    load.add_argument(
        "--infer-types", action="store_true", help="keep all columns and decimals"
    )

    model = add_command("speed", _run_speed_command)
    model.add_argument("--files", required=True, help=_RAW_FILES_HELP)
    model.add_argument("--output", required=True, help="the folder to write to")
    model.add_argument("--label", default=speed.LABEL, help="the column to predict")
    model.add_argument(
        "--features", nargs="+", default=speed.LINEAR_FEATURES, help="its inputs"
    )
    model.add_argument(
        "--outliers", nargs="+", default=(), help="columns whose outliers to drop"
    )

    register = add_command("register", _run_register_command)
    register.add_argument("--register", required=True, help="the Parquet site register")
    register.add_argument("--sheets", required=True, help=_RAW_FILES_HELP)
    register.add_argument(
        "--output", required=True, help="the data folder for the new register"
    )

    job_subparsers = add_command("follow", _run_follow_command).add_subparsers(
        dest="job", required=True
    )
    for name, job_class in _STREAMING_JOBS.items():
        job_parser = job_subparsers.add_parser(name, help=_get_doc_summary(job_class))
        job_parser.add_argument(
            "--feed", required=True, help="the folder in which files land"
        )
        job_parser.add_argument(
            "--store", required=True, help="the folder for tables and progress"
        )
        job_parser.add_argument(
            "--every", help="keep running, at an interval such as '5 minutes'"
        )
        _add_year_argument(job_parser)
        if job_class is SiteCongestion:
            job_parser.add_argument(
                "--locations", required=True, help="the Parquet site register"
            )
        if job_class is ForecastDeviation:
            job_parser.add_argument(
                "--history", required=True, help="a Parquet table of past readings"
            )
            _add_cutoff_argument(job_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in REPORTS.items():
            print(f"{name:30} {_get_doc_summary(report)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    args.run(get_session(args.master), args)
