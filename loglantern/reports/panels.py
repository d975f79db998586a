"""Individual dashboard panels. Each reads only the column it reports on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.measures import record_count
from loglantern.functions.requests import error_reason, is_error
from loglantern.functions.times import log_date

TOP_LIST_LENGTH = 10


def order_by_count_desc(item_col: str, count_col: str = "records") -> list[Column]:
    """Return the sort order for all rankings: count descending, then item by code point with nulls last."""
    return [F.desc(count_col), F.asc_nulls_last(item_col)]


def distribution(logs: DataFrame, field: str) -> DataFrame:
    """Count requests by `field`, sorted by count descending. Nulls form their own group."""
    return logs.groupBy(field).agg(record_count()).orderBy(*order_by_count_desc(field))


def top_values(logs: DataFrame, field: str, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the `k` most frequent values of `field` without a full sort."""
    return distribution(logs, field).limit(k)


def total_logs(logs: DataFrame) -> DataFrame:
    """Return the total request count as a single row."""
    return logs.agg(record_count())


def error_rows(logs: DataFrame) -> DataFrame:
    """Filter to failed requests. Both status prefix predicates are pushed down to the scan."""
    return logs.filter(is_error())


def error_frequency(logs: DataFrame) -> DataFrame:
    """Count failed requests by status code, sorted by count descending."""
    return distribution(error_rows(logs), "status_code")


def error_types(logs: DataFrame) -> DataFrame:
    """Count failed requests by status code and add the HTTP reason phrase."""
    return error_frequency(logs).select(
        "status_code", error_reason().alias("reason"), "records"
    )


def traffic_by_hour(logs: DataFrame) -> DataFrame:
    """Count requests by hour of day across all dates."""
    return (
        logs.groupBy(F.hour("logged_at").alias("hour"))
        .agg(record_count())
        .orderBy(F.asc_nulls_last("hour"))
    )


def traffic_by_date(logs: DataFrame) -> DataFrame:
    """Count requests by calendar date."""
    return (
        logs.groupBy(log_date())
        .agg(record_count())
        .orderBy(F.asc_nulls_last("log_date"))
    )


def response_time_stats(logs: DataFrame) -> DataFrame:
    """Return the average, maximum and minimum response time as a single row, including failed requests."""
    latency = F.col("response_time")
    return logs.agg(
        F.avg(latency).alias("avg_ms"),
        F.max(latency).alias("max_ms"),
        F.min(latency).alias("min_ms"),
    )
