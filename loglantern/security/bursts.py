"""Rate-based attack detection: brute force, credential stuffing, path scanning and scraping."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.measures import record_count, sums, suspicious_count
from loglantern.functions.requests import is_auth_failure, is_suspicious, request_path
from loglantern.functions.times import HOUR, MINUTE, slot_number, slot_start
from loglantern.operators.skew import join_lookup
from loglantern.operators.sliding import with_trailing_sums
from loglantern.reports.routes import filter_by_route_kind

# Attack detection thresholds (inclusive).
BRUTE_FORCE_FAILURES = 5
BRUTE_FORCE_WINDOW = timedelta(minutes=10)
STUFFING_USERS_PER_HOUR = 3
SCANNING_PATHS_PER_HOUR = 10
SCRAPING_REQUESTS_PER_MINUTE = 1_000


def _hour_start() -> Column:
    return slot_start(HOUR, slot_number(HOUR)).alias("hour_start")


def _count_in_sliding_window(
    logs: DataFrame, keys: Sequence[str], window: timedelta
) -> DataFrame:
    """Count rows per key at each timestamp (`records`) and in the window ending at it (`in_span`)."""
    counts = (
        logs.dropna(subset=[*keys, "logged_at"])
        .groupBy(*keys, "logged_at")
        .agg(record_count())
    )
    return with_trailing_sums(counts, keys, "logged_at", window, {"in_span": "records"})


def filter_failed_logins(logs: DataFrame, routes: DataFrame) -> DataFrame:
    """Return authentication failures on login routes with a non-null IP address, user and timestamp."""
    auth_failures = logs.filter(is_auth_failure()).dropna(
        subset=["ip_address", "user_name", "logged_at"]
    )
    return filter_by_route_kind(auth_failures, routes, "login")


def failed_login_bursts(
    logs: DataFrame,
    routes: DataFrame,
    threshold: int = BRUTE_FORCE_FAILURES,
    window: timedelta = BRUTE_FORCE_WINDOW,
) -> DataFrame:
    """Detect brute force: (IP, user) pairs with at least `threshold` failed logins in a sliding `window`."""
    return (
        _count_in_sliding_window(
            filter_failed_logins(logs, routes), ["ip_address", "user_name"], window
        )
        .groupBy("ip_address", "user_name")
        .agg(
            F.max("in_span").alias("peak_failures"),
            F.min(F.when(F.col("in_span") >= threshold, F.col("logged_at"))).alias(
                "first_alert_at"
            ),
            F.sum("records").alias("failures"),
        )
        .filter(F.col("peak_failures") >= threshold)
    )


def credential_stuffing_sources(
    logs: DataFrame,
    routes: DataFrame,
    accounts: DataFrame,
    threshold: int = STUFFING_USERS_PER_HOUR,
) -> DataFrame:
    """Detect credential stuffing: IPs with failed logins for at least `threshold` distinct users in a clock hour."""
    known_users = accounts.select("user_name", F.lit(True).alias("known"))
    attempts = (
        filter_failed_logins(logs, routes)
        .groupBy("ip_address", _hour_start(), "user_name")
        .agg(record_count(), suspicious_count())
    )
    return (
        join_lookup(
            attempts, known_users, ["user_name"], salt_from="ip_address", how="left"
        )
        .groupBy("ip_address", "hour_start")
        .agg(
            F.count("*").alias("users_tried"),
            F.count_if(F.col("known").isNull()).alias("unknown_users"),
            F.sum("records").alias("failures"),
            F.sum("suspicious").alias("labelled"),
        )
        .filter(F.col("users_tried") >= threshold)
    )


def path_scanning_sources(
    logs: DataFrame, threshold: int = SCANNING_PATHS_PER_HOUR
) -> DataFrame:
    """Detect path scanning: IPs with 404 responses on at least `threshold` distinct paths in a clock hour."""
    return (
        logs.filter(F.col("status_code") == "404")
        .dropna(subset=["ip_address", "logged_at", "endpoint"])
        .groupBy("ip_address", _hour_start())
        .agg(
            F.count_distinct(request_path()).alias("paths_tried"),
            F.count("*").alias("misses"),
            F.count_if(is_suspicious()).alias("labelled"),
        )
        .filter(F.col("paths_tried") >= threshold)
    )


def request_rate_peaks(
    logs: DataFrame, threshold: int = SCRAPING_REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return each IP's peak request count in a sliding 60-second window, its first occurrence and a scraping flag."""
    peak = F.min(F.struct((-F.col("in_span")).alias("rank"), "logged_at"))
    return (
        _count_in_sliding_window(logs, ["ip_address"], MINUTE)
        .groupBy("ip_address")
        .agg(
            *sums("records"),
            F.max("in_span").alias("peak_requests"),
            peak["logged_at"].alias("peak_at"),
        )
        .withColumn("scraping", F.col("peak_requests") >= threshold)
    )
