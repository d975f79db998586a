"""Streaming alerts on incoming requests."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loglantern.classifier.model import LinearModel
from loglantern.classifier.scoring import score_logs
from loglantern.functions.measures import sums
from loglantern.functions.requests import is_auth_failure, is_success
from loglantern.functions.times import DAY
from loglantern.operators.skew import join_lookup
from loglantern.operators.sliding import with_trailing_sums
from loglantern.plans.scratch import materialized
from loglantern.plans.sizing import broadcast_if_small
from loglantern.reports.routes import filter_by_route_kind
from loglantern.security.bursts import BRUTE_FORCE_FAILURES, BRUTE_FORCE_WINDOW
from loglantern.security.watchlist import deduplicate_watchlist
from loglantern.sources.keyed_table import KeyedTable
from loglantern.sources.tables import read_output
from loglantern.streaming.job import StreamingJob, UpsertJob
from loglantern.streaming.reach import get_dates_in_range, filter_to_key_time_range

_EVENT_TIME_BOUNDS = ("logged_at", "logged_at")


class ScoringAlerts(StreamingJob):
    """Emits an alert for each request the model flags, noting whether its IP was watchlisted at event time."""

    def __init__(
        self, spark: SparkSession, folder: str, model: LinearModel, watchlist: DataFrame
    ):
        super().__init__(spark, folder)
        self.model = model
        self.watchlist = watchlist

    def writer(self, source: DataFrame) -> DataStreamWriter:
        alerts = (
            score_logs(source, self.model)
            .filter("flagged")
            .select("log_id", "logged_at", "ip_address", "endpoint", "probability")
            .join(
                broadcast_if_small(deduplicate_watchlist(self.watchlist)),
                "ip_address",
                "left",
            )
            .withColumn(
                "watchlisted",
                F.coalesce(F.col("listed_at") <= F.col("logged_at"), F.lit(False)),
            )
            .drop("listed_at")
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def read(self) -> DataFrame:
        request_ddl = (
            "log_id bigint, logged_at timestamp_ntz, ip_address string, endpoint string"
        )
        return read_output(
            self.spark,
            f"{self.folder}/alerts",
            f"{request_ddl}, probability double, watchlisted boolean",
        )


def alarming_moments(attempts: DataFrame) -> DataFrame:
    """Return the users and timestamps of successful logins whose preceding failures meet the brute-force threshold."""
    counts = attempts.groupBy("user_name", "logged_at").agg(
        *sums("failed"), F.min("failed").alias("all_failed")
    )
    return (
        with_trailing_sums(
            counts,
            ["user_name"],
            "logged_at",
            BRUTE_FORCE_WINDOW,
            {"failures": "failed"},
            include_own_time=False,
        )
        .filter(
            (F.col("all_failed") == 0) & (F.col("failures") >= BRUTE_FORCE_FAILURES)
        )
        .select("user_name", "logged_at", "failures")
    )


class LoginTakeovers(UpsertJob):
    """Alerts on a successful login after at least five failures for that account in ten minutes, from any IP.

    Login attempts are retained because a late-arriving failure can trigger an alert for an already processed
    success, or increase its failure count. Each micro-batch re-evaluates only the successes near its own events.
    """

    def __init__(self, spark: SparkSession, folder: str, routes: DataFrame):
        super().__init__(spark, folder)
        self.routes = routes
        attempt_ddl = "log_id bigint, user_name string, ip_address string, logged_at timestamp_ntz"
        self.attempts = KeyedTable(
            spark,
            f"{folder}/attempts",
            f"{attempt_ddl}, failed int",
            period=_EVENT_TIME_BOUNDS,
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", f"{attempt_ddl}, failures bigint", ("log_id",)
        )

    def changes(self, source: DataFrame) -> DataFrame:
        candidates = source.filter(is_auth_failure() | is_success()).dropna(
            subset=["user_name", "logged_at"]
        )
        return filter_by_route_kind(candidates, self.routes, "login").select(
            "log_id",
            "user_name",
            "ip_address",
            "logged_at",
            is_auth_failure().cast("int").alias("failed"),
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        new_attempts = self.attempts.upsert(batch_id, changes)

        def read_attempts_within(margin: timedelta, dates: set[date]) -> DataFrame:
            return filter_to_key_time_range(
                self.attempts.read(dates=sorted(dates)),
                new_attempts,
                "user_name",
                *_EVENT_TIME_BOUNDS,
                margin,
            )

        # Evaluating successes within one window of the batch requires the failures within two windows,
        # which may fall on the previous day.
        affected_dates = set(
            get_dates_in_range(new_attempts, *_EVENT_TIME_BOUNDS, BRUTE_FORCE_WINDOW)
        )
        history = read_attempts_within(
            2 * BRUTE_FORCE_WINDOW,
            affected_dates | {day - DAY for day in affected_dates - {date.min}},
        )
        successes = read_attempts_within(BRUTE_FORCE_WINDOW, affected_dates).filter(
            F.col("failed") == 0
        )
        with materialized(
            alarming_moments(history), "alarming-moments"
        ) as flagged_logins:
            self.alerts.upsert(
                batch_id,
                join_lookup(
                    successes,
                    flagged_logins,
                    ["user_name", "logged_at"],
                    salt_from="log_id",
                ),
            )

    def read(self) -> DataFrame:
        return self.alerts.read()
