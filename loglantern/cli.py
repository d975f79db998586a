"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from loglantern import catalog
from loglantern.classifier import jobs, raw_jobs
from loglantern.classifier.behaviour import train_detector
from loglantern.classifier.evaluation import classification_report
from loglantern.classifier.model import LinearModel, load_deployed_model, load_model
from loglantern.errors import InputError
from loglantern.features.text import TextSettings
from loglantern.ingest.daily_counts import DailyCounts
from loglantern.ingest.lines import ingest_lines
from loglantern.ingest.retention import RetentionStore
from loglantern.ingest.uploads import LineStore
from loglantern.operators.sampling import DEFAULT_SEED
from loglantern.reports.daily import update_history
from loglantern.reports.dashboard import dashboard_report
from loglantern.schema import ATTACK_FIELDS
from loglantern.session import get_session
from loglantern.sources.json_lines import open_logs, publish_logs
from loglantern.sources.tables import read_table, stream_table
from loglantern.streaming.alerts import LoginTakeovers, ScoringAlerts
from loglantern.streaming.ingest import LineIngest
from loglantern.streaming.job import StreamingJob
from loglantern.streaming.monitors import (
    AddressProfiles,
    ErrorWindows,
    StreamingDashboard,
)
from loglantern.streaming.retraining import ModelRefresh
from loglantern.streaming.sessions import UserSessions

_LIVE_JOBS: dict[str, Callable[[SparkSession, str, str], StreamingJob]] = {
    "ingest": lambda spark, job_dir, data_dir: LineIngest(spark, job_dir),
    "dashboard": lambda spark, job_dir, data_dir: StreamingDashboard(spark, job_dir),
    "error-windows": lambda spark, job_dir, data_dir: ErrorWindows(spark, job_dir),
    "address-profiles": lambda spark, job_dir, data_dir: AddressProfiles(
        spark, job_dir
    ),
    "sessions": lambda spark, job_dir, data_dir: UserSessions(spark, job_dir),
    "takeovers": lambda spark, job_dir, data_dir: LoginTakeovers(
        spark, job_dir, read_table(spark, data_dir, "api_routes")
    ),
    "alerts": lambda spark, job_dir, data_dir: ScoringAlerts(
        spark,
        job_dir,
        load_deployed_model(spark, data_dir),
        read_table(spark, data_dir, "ip_watchlist"),
    ),
    "model-refresh": lambda spark, job_dir, data_dir: ModelRefresh(
        spark, job_dir, load_deployed_model(spark, data_dir)
    ),
}


def _model(spark: SparkSession, args: Namespace) -> LinearModel:
    return load_model(
        spark,
        args.model,
        spark.read.parquet(args.stop_words) if args.stop_words else None,
    )


def _query(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run a built-in query against a data directory."""
    result = catalog.get_all_queries()[args.name](spark, args.data)
    if not args.output:
        return [result]
    result.write.parquet(args.output)
    return []


def _publish(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Publish logs to a JSON Lines directory and verify the output by reading it back."""
    return [publish_logs(spark, args.source, args.folder).groupBy().count()]


def _ingest(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Ingest a table of raw lines into a typed table, quarantining invalid lines."""
    return [
        ingest_lines(spark, args.source, args.table, args.quarantine)
        .groupBy("verdict")
        .count()
    ]


def _apply_uploads(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Apply the uploads in a data directory to a store's current lines and daily counts."""
    uploads = read_table(spark, args.data, "log_uploads")
    lines = read_table(spark, args.data, "log_lines")
    LineStore(spark, f"{args.store}/current").apply(uploads, lines)
    counts = DailyCounts(spark, f"{args.store}/daily")
    counts.apply(uploads, lines)
    return [counts.read().orderBy("log_date", "status_code")]


def _expire(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Load new requests into a store and replace requests before the cutoff date with hourly aggregates."""
    store = RetentionStore(spark, args.store)
    store.apply(read_table(spark, args.data, "request_logs"), args.cut_off)
    return [store.hourly_traffic().groupBy("tier").sum("records")]


def _dashboard(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Show every dashboard panel for a JSON Lines directory."""
    return [dashboard_report(spark, args.source)]


def _daily_report(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Write daily reports for the given dates, or for all dates by default."""
    update_history(open_logs(spark, args.source), args.history, args.date)
    return []


def _train(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Train and save the classifier."""
    excluded_fields = ATTACK_FIELDS if args.without_leaks else ()
    if args.stop_words:
        settings = TextSettings.from_table(
            spark.read.parquet(args.stop_words), excluded_fields
        )
    else:
        settings = TextSettings(
            tuple(StopWordsRemover.loadDefaultStopWords("english")), excluded_fields
        )
    if args.skip_bad_files:
        run, rejected_files = raw_jobs.train_from_uploads(
            spark, args.source, args.model, settings, args.c
        )
        return [rejected_files, run.hold_out_report()]
    if args.final:
        return [
            jobs.train_final(spark, args.source, args.model, settings, args.c).orderBy(
                "weight", ascending=False
            )
        ]
    return [
        jobs.train(
            spark, args.source, args.model, settings, not args.without_leaks, args.c
        ).hold_out_report()
    ]


def _train_behaviour(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Train and save a detector that classifies requests by their IP address's activity in the last ten minutes."""
    scored = train_detector(read_table(spark, args.data, "request_logs"), args.detector)
    return [classification_report(scored.filter("held_out"))]


def _score(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Score every request and write the prediction table."""
    predictions = jobs.score_all(spark, args.source, _model(spark, args), args.output)
    return [predictions.groupBy("true_label", "predicted_label").count()]


def _score_lines(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Score every raw line as is and write the predictions, marking malformed lines."""
    raw_jobs.score_lines(spark, args.source, _model(spark, args), args.output)
    return []


def _detect(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Show every dashboard panel, the detection counts and a sample of classified requests."""
    return list(
        raw_jobs.dashboard_with_detection(
            spark, args.source, _model(spark, args), args.size, args.seed
        )
    )


def _sample(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Show the dashboard's detection section for a sample of 50 to 2,000 requests."""
    sample = jobs.score_dashboard_sample(
        spark, args.source, _model(spark, args), args.size, args.seed
    )
    return [sample.summary(), sample.distribution(), sample.table()]


def _check(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Evaluate a model on a sample and preview 20 scored rows."""
    sample = jobs.score_sample(
        spark, args.source, _model(spark, args), args.size, args.seed
    )
    return [sample.summary(), sample.preview()]


def _stream(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run a streaming job that processes new files as they arrive in its source table."""
    job = _LIVE_JOBS[args.job](spark, args.folder, args.data)
    source = stream_table(
        spark, args.data, "log_lines" if args.job == "ingest" else "request_logs"
    )
    job.start(source, args.every).awaitTermination()
    return [job.read()]


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loglantern",
        description="Analytics and attack detection for web-request logs.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default, the one that spark-submit names"
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="most rows to print of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if "model" in path_args:
            subparser.add_argument(
                "--stop-words",
                help="Parquet table of stop words; a saved model brings its own",
            )
        return subparser

    query = add_command("query", _query)
    query.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    query.add_argument("data")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )

    add_command("publish", _publish, "source", "folder")
    add_command("ingest", _ingest, "source", "table", "quarantine")
    add_command("apply-uploads", _apply_uploads, "data", "store")
    add_command("expire", _expire, "data", "store").add_argument(
        "cut_off", type=date.fromisoformat
    )
    add_command("dashboard", _dashboard, "source")
    daily = add_command("daily-report", _daily_report, "source", "history")
    daily.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="may be repeated",
    )

    train = add_command("train", _train, "source", "model")
    train.add_argument(
        "--without-leaks",
        action="store_true",
        help="hide the attack fields and the held-out rows",
    )
    mode = train.add_mutually_exclusive_group()
    mode.add_argument("--final", action="store_true", help="hold nothing out")
    mode.add_argument(
        "--skip-bad-files",
        action="store_true",
        help="list files with bad JSON and train on the rest",
    )
    train.add_argument(
        "-c", type=float, default=1.0, help="inverse strength of the penalty"
    )

    add_command("train-behaviour", _train_behaviour, "data", "detector")
    add_command("score", _score, "source", "model", "output")
    add_command("score-lines", _score_lines, "source", "model", "output")
    for name, handler, default_size in (
        ("detect", _detect, jobs.DASHBOARD_SAMPLE_SIZE),
        ("sample", _sample, jobs.DASHBOARD_SAMPLE_SIZE),
        ("check", _check, jobs.CHECK_SAMPLE_SIZE),
    ):
        sample_parser = add_command(name, handler, "source", "model")
        sample_parser.add_argument("--size", type=int, default=default_size)
        sample_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_LIVE_JOBS)
    stream.add_argument("data")
    stream.add_argument(
        "folder", help="where the job keeps its results and its checkpoint"
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    return parser


def _print_catalog() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:<32} {query.__doc__}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loglantern").setLevel(logging.INFO)
    try:
        for result in args.run(get_session(args.master), args):
            result.show(args.rows, truncate=60)
    except InputError as error:
        print(f"loglantern: {error}", file=sys.stderr)
        return 1
    return 0
