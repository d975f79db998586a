"""Entry points that run each streaming job over all available data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.classifier.model import load_deployed_model
from loglantern.plans.scratch import new_scratch_path
from loglantern.plans.sizing import choose_num_partitions
from loglantern.sources.tables import read_table, stream_table
from loglantern.streaming.alerts import LoginTakeovers, ScoringAlerts
from loglantern.streaming.ingest import LineIngest, verdict_counts
from loglantern.streaming.job import StreamingJob
from loglantern.streaming.monitors import (
    AddressProfiles,
    ErrorWindows,
    StreamingDashboard,
)
from loglantern.streaming.retraining import ModelRefresh
from loglantern.streaming.sessions import UserSessions


def _run_available_now(
    job: StreamingJob, data_dir: str, table: str = "request_logs"
) -> DataFrame:
    num_partitions = choose_num_partitions(read_table(job.spark, data_dir, table))
    return job.catch_up(stream_table(job.spark, data_dir, table), num_partitions)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw lines exactly once and count the stored lines by verdict and date."""
    return verdict_counts(
        _run_available_now(
            LineIngest(spark, new_scratch_path(spark, "line-ingest")),
            data_dir,
            "log_lines",
        )
    )


def stream_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dashboard panel after each micro-batch and return the final report."""
    return _run_available_now(
        StreamingDashboard(spark, new_scratch_path(spark, "live-dashboard")), data_dir
    )


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rate and response time over ten-minute windows that slide every five minutes."""
    return _run_available_now(
        ErrorWindows(spark, new_scratch_path(spark, "error-windows")), data_dir
    )


def stream_address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a running profile for each client IP address."""
    return _run_available_now(
        AddressProfiles(spark, new_scratch_path(spark, "address-profiles")), data_dir
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by user, extending and merging sessions as requests arrive."""
    return _run_available_now(
        UserSessions(spark, new_scratch_path(spark, "user-sessions")), data_dir
    )


def stream_scoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming request flagged by the deployed model."""
    model = load_deployed_model(spark, data_dir)
    watchlist_df = read_table(spark, data_dir, "ip_watchlist")
    return _run_available_now(
        ScoringAlerts(
            spark, new_scratch_path(spark, "scoring-alerts"), model, watchlist_df
        ),
        data_dir,
    )


def stream_login_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each successful login that closely follows five or more failed attempts."""
    routes_df = read_table(spark, data_dir, "api_routes")
    return _run_available_now(
        LoginTakeovers(spark, new_scratch_path(spark, "login-takeovers"), routes_df),
        data_dir,
    )


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model version that was active when it arrived."""
    model = load_deployed_model(spark, data_dir)
    return _run_available_now(
        ModelRefresh(spark, new_scratch_path(spark, "model-refresh"), model), data_dir
    )
