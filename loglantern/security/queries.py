"""Security reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.security import access, attacks, bursts, watchlist
from loglantern.sources.tables import read_table, request_logs


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brute force: (IP, user) pairs with at least five failed logins within ten minutes."""
    return bursts.failed_login_bursts(
        request_logs(spark, data_dir), read_table(spark, data_dir, "api_routes")
    )


def credential_stuffing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credential stuffing: IPs with failed logins for at least three distinct users in a clock hour."""
    routes = read_table(spark, data_dir, "api_routes")
    accounts = read_table(spark, data_dir, "accounts")
    return bursts.credential_stuffing_sources(
        request_logs(spark, data_dir), routes, accounts
    )


def path_scanning_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect path scanning: IPs with 404 responses on at least ten distinct paths in a clock hour."""
    return bursts.path_scanning_sources(request_logs(spark, data_dir))


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's peak request rate, flagging 1,000 or more requests per minute as scraping."""
    return bursts.request_rate_peaks(request_logs(spark, data_dir))


def unauthorized_admin_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests to admin routes by non-admin users."""
    routes = read_table(spark, data_dir, "api_routes")
    accounts = read_table(spark, data_dir, "accounts")
    return access.unauthorized_admin_access(
        request_logs(spark, data_dir), routes, accounts
    )


def watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each watchlisted IP's activity before and after it was listed."""
    return watchlist.watchlist_hits(
        request_logs(spark, data_dir), read_table(spark, data_dir, "ip_watchlist")
    )


def watchlist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from each connected account and IP to the nearest watchlisted IP."""
    return watchlist.watchlist_exposure(
        request_logs(spark, data_dir), read_table(spark, data_dir, "ip_watchlist")
    )


def attack_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate severity counts and distinct sources and targets per attack pattern."""
    return attacks.severity_summary(request_logs(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacking IPs into campaigns by shared target accounts."""
    return attacks.attack_campaigns(request_logs(spark, data_dir))
