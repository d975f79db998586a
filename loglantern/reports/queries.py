"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.plans.scratch import new_scratch_path
from loglantern.reports import (
    audience,
    daily,
    dashboard,
    estimates,
    funnel,
    panels,
    routes,
    timeline,
    visits,
)
from loglantern.sources.tables import read_table, request_logs, table_path


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard panels directly from the raw JSON lines."""
    return dashboard.dashboard_report(spark, table_path(data_dir, "log_lines"))


def log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard panels in a single scan of the typed logs."""
    return dashboard.report_from_logs(request_logs(spark, data_dir))


def daily_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard's counts and top lists for every date, and return that history."""
    return daily.update_history(
        request_logs(spark, data_dir), new_scratch_path(spark, "report-history")
    )


def total_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all logged requests."""
    return panels.total_logs(request_logs(spark, data_dir))


def error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests with all their columns."""
    return panels.error_rows(request_logs(spark, data_dir))


def error_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests by status code."""
    return panels.error_frequency(request_logs(spark, data_dir))


def error_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests by status code and add the HTTP reason phrase."""
    return panels.error_types(request_logs(spark, data_dir))


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by hour of day."""
    return panels.traffic_by_hour(request_logs(spark, data_dir))


def traffic_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by calendar date."""
    return panels.traffic_by_date(request_logs(spark, data_dir))


def method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by HTTP method."""
    return panels.distribution(request_logs(spark, data_dir), "method")


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by device type."""
    return panels.distribution(request_logs(spark, data_dir), "device")


def browser_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by browser."""
    return panels.distribution(request_logs(spark, data_dir), "browser")


def suspicious_pattern_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by recorded attack pattern; normal traffic is grouped under null."""
    return panels.distribution(request_logs(spark, data_dir), "suspicious_pattern")


def response_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, maximum and minimum response time."""
    return panels.response_time_stats(request_logs(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 client IP addresses by request count."""
    return panels.top_values(request_logs(spark, data_dir), "ip_address")


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 raw endpoint paths by request count."""
    return panels.top_values(request_logs(spark, data_dir), "endpoint")


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 referrers by request count."""
    return panels.top_values(request_logs(spark, data_dir), "referrer")


def traffic_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour and minute of each date, for capacity planning."""
    return timeline.traffic_peaks(request_logs(spark, data_dir))


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's error rate and the baseline rate over the preceding 24 hours."""
    return timeline.hourly_error_rate(request_logs(spark, data_dir))


def server_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and report their time ranges and affected user counts."""
    return timeline.server_error_episodes(request_logs(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and latency by API route, comparing latency with the route's normal range."""
    return routes.route_performance(
        request_logs(spark, data_dir), read_table(spark, data_dir, "api_routes")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latencies by date and route."""
    return routes.latency_percentiles(
        request_logs(spark, data_dir), read_table(spark, data_dir, "api_routes")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that browse, then order, then pay, by date and device."""
    return funnel.purchase_funnel(
        request_logs(spark, data_dir), read_table(spark, data_dir, "api_routes")
    )


def route_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive routes within user sessions."""
    return routes.route_transitions(
        request_logs(spark, data_dir), read_table(spark, data_dir, "api_routes")
    )


def device_browser_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and latency by device and browser, with subtotals."""
    return audience.device_browser_totals(request_logs(spark, data_dir))


def user_agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by user agent OS and browser, along with mismatches against the logged browser."""
    return audience.user_agent_breakdown(request_logs(spark, data_dir))


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, clients and suspicious requests by referrer host or tag."""
    return audience.referrer_sources(request_logs(spark, data_dir))


def region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and suspicious requests by region."""
    return audience.traffic_by_region(
        request_logs(spark, data_dir), read_table(spark, data_dir, "ip_regions")
    )


def department_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API usage, idle accounts and suspicious activity by department and role."""
    return audience.department_usage(
        request_logs(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by client IP address."""
    return visits.address_sessions(request_logs(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct IP and user counts from stored daily summaries."""
    summaries = estimates.store_client_summaries(
        request_logs(spark, data_dir), new_scratch_path(spark, "client-summaries")
    )
    return estimates.estimate_rolling_clients(summaries)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latencies per date and overall."""
    return estimates.estimate_latency_percentiles(request_logs(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which IP addresses, endpoints and referrers each account for at least 0.5% of traffic."""
    return estimates.find_heavy_hitters(request_logs(spark, data_dir))
