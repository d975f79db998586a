"""Incremental sessionization of user requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.measures import (
    error_count,
    record_count,
    sums,
    suspicious_count,
)
from loglantern.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    with_session_start,
)
from loglantern.plans.scratch import materialized
from loglantern.sources.keyed_table import KeyedTable
from loglantern.streaming.job import UpsertJob
from loglantern.streaming.reach import get_dates_in_range, filter_to_key_time_range

_SESSION_TIME_BOUNDS = ("started_at", "ended_at")


class UserSessions(UpsertJob):
    """Extends and merges stored sessions, accepting arbitrarily late requests.

    The session table is the job's only state. Each micro-batch is aggregated into activity spans and merged
    with only the stored sessions it can affect. The merged sessions then replace those stored sessions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "user_name string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "records bigint, errors bigint, suspicious bigint"
        )
        self.sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            schema,
            ("user_name", "started_at"),
            period=_SESSION_TIME_BOUNDS,
        )

    def changes(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("user_name", "logged_at", "status_code", "label")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_df = aggregate_activity_spans(
            batch_df,
            "user_name",
            SESSION_GAP,
            record_count(),
            error_count(),
            suspicious_count(),
        )
        with materialized(activity_df.drop("slot"), "user-spans") as spans_df:
            stored_df = self.sessions.read(
                batch_id,
                get_dates_in_range(spans_df, *_SESSION_TIME_BOUNDS, SESSION_GAP),
            )
            affected_df = filter_to_key_time_range(
                stored_df, spans_df, "user_name", *_SESSION_TIME_BOUNDS, SESSION_GAP
            )
            merged_df = (
                with_session_start(
                    spans_df.unionByName(affected_df), "user_name", SESSION_GAP
                )
                .groupBy("user_name", F.col("session_start").alias("started_at"))
                .agg(
                    F.max("ended_at").alias("ended_at"),
                    *sums("records", "errors", "suspicious"),
                )
            )
            self.sessions.upsert(batch_id, merged_df, delete=affected_df)

    def read(self) -> DataFrame:
        return self.sessions.read()
