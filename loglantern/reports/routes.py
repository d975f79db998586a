"""Traffic, latency and navigation reports per API route, with paths normalized to route templates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.measures import error_count, record_count
from loglantern.functions.requests import path_template
from loglantern.functions.times import log_date
from loglantern.operators.ranking import exact_percentiles
from loglantern.operators.sequences import with_previous
from loglantern.operators.sessions import SESSION_GAP
from loglantern.plans.barriers import with_column_once
from loglantern.plans.sizing import broadcast_if_small

OTHER_ROUTE = "(other)"


def with_route(logs: DataFrame, routes: DataFrame, *route_cols: str) -> DataFrame:
    """Left join each request to its `route` and `route_cols`, which are null for unmatched requests."""
    route_lookup = broadcast_if_small(routes.select("route", *route_cols))
    requests = with_column_once(logs, "_template", path_template())
    return requests.join(
        route_lookup, F.col("_template") == F.col("route"), "left"
    ).drop("_template")


def filter_by_route_kind(logs: DataFrame, routes: DataFrame, kind: str) -> DataFrame:
    """Filter to requests whose route is of the given kind, such as `login`."""
    joined = with_route(logs, routes.filter(F.col("kind") == kind))
    return joined.filter(F.col("route").isNotNull()).drop("route")


def route_performance(logs: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate traffic, errors and latency by route, counting requests outside its normal latency range.

    Routes with no traffic get zero counts. Unmatched requests are grouped under a null route.
    """
    latency = F.col("response_time")
    route_stats = (
        with_route(logs, routes, "normal_min_ms", "normal_max_ms")
        .groupBy("route")
        .agg(
            record_count(),
            error_count(),
            F.avg(latency).alias("avg_ms"),
            F.min(latency).alias("min_ms"),
            F.max(latency).alias("max_ms"),
            F.count_if(latency < F.col("normal_min_ms")).alias("below_band"),
            F.count_if(latency > F.col("normal_max_ms")).alias("above_band"),
        )
    )
    all_route_stats = routes.select("route").join(route_stats, "route", "full")
    return all_route_stats.fillna(0, ["records", "errors", "below_band", "above_band"])


def latency_percentiles(logs: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute exact p50, p95 and p99 response times by date and route."""
    latencies = with_route(logs.filter(F.col("logged_at").isNotNull()), routes).select(
        log_date(), "route", "response_time"
    )
    return exact_percentiles(
        latencies,
        ["log_date", "route"],
        "response_time",
        {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99},
    )


def route_transitions(logs: DataFrame, routes: DataFrame) -> DataFrame:
    """Count transitions between consecutive routes within user sessions."""
    requests = with_route(
        logs.dropna(subset=["user_name", "logged_at"]), routes
    ).select(
        "log_id",
        "logged_at",
        "user_name",
        F.coalesce("route", F.lit(OTHER_ROUTE)).alias("route"),
    )
    return (
        with_previous(requests, "user_name", ["route", "logged_at"])
        .filter(F.col("logged_at") <= F.col("previous.logged_at") + F.lit(SESSION_GAP))
        .groupBy(
            F.col("previous.route").alias("from_route"),
            F.col("route").alias("to_route"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_name").alias("users"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_route")),
        )
    )
