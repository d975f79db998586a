"""Ingestion jobs and data quality checks over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loglantern.functions.times import WEEK
from loglantern.ingest import discovery, quality, upload_checks
from loglantern.ingest.daily_counts import DailyCounts
from loglantern.ingest.lines import ingest_lines
from loglantern.ingest.retention import RetentionStore, split_backfill_batches
from loglantern.ingest.uploads import LineStore, iter_upload_snapshots
from loglantern.plans.scratch import new_scratch_path
from loglantern.plans.sizing import ensure_parallelism
from loglantern.sources.tables import read_table, request_logs, table_path

BACKFILL_RUNS = 3
RETENTION_CUTOFF = date(2025, 3, 25)


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "log_lines"), "line_id")


def _backfill(
    spark: SparkSession, data_dir: str, store: LineStore | DailyCounts
) -> DataFrame:
    lines = read_table(spark, data_dir, "log_lines")
    for uploads in iter_upload_snapshots(
        read_table(spark, data_dir, "log_uploads"), BACKFILL_RUNS
    ):
        store.apply(uploads, lines)
    return store.read()


def ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw lines into typed and quarantine tables, and return each line with its verdict."""
    output_dir = new_scratch_path(spark, "ingest")
    return ingest_lines(
        spark,
        table_path(data_dir, "log_lines"),
        f"{output_dir}/logs",
        f"{output_dir}/quarantine",
    )


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all uploads into a new store, and return the lines of each file's latest upload."""
    return _backfill(
        spark, data_dir, LineStore(spark, new_scratch_path(spark, "line-store"))
    )


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the stored daily counts from all uploads, and return them."""
    return _backfill(
        spark, data_dir, DailyCounts(spark, new_scratch_path(spark, "daily-counts"))
    )


def expire_old_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store, advancing the retention cutoff one week per batch, and return its hourly traffic."""
    store = RetentionStore(spark, new_scratch_path(spark, "expiring-store"))
    for batch_number, logs in enumerate(
        split_backfill_batches(request_logs(spark, data_dir), BACKFILL_RUNS), 1
    ):
        store.apply(logs, RETENTION_CUTOFF - (BACKFILL_RUNS - batch_number) * WEEK)
    return store.hourly_traffic()


def inferred_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields of the raw lines, with their types and frequencies."""
    return discovery.infer_schema(_read_raw_lines(spark, data_dir))


def strict_upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a strict parser would accept each uploaded file, and report its first malformed line."""
    return upload_checks.check_uploads(
        read_table(spark, data_dir, "log_uploads"), _read_raw_lines(spark, data_dir)
    )


def upload_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days it takes for all of each date's requests to be uploaded."""
    return upload_checks.compute_upload_lateness(
        read_table(spark, data_dir, "log_uploads"), _read_raw_lines(spark, data_dir)
    )


def record_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log schema rules that each record violates."""
    return quality.rule_violations(request_logs(spark, data_dir))


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and most frequent value of every log field."""
    return quality.field_profile(request_logs(spark, data_dir))
