"""Session-level reports over request logs."""

from datetime import timedelta

from pyspark.sql import DataFrame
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
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import materialize


def address_sessions(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize requests by IP address, splitting on inactivity longer than `gap`, and summarize each session.

    A gateway's session may last for weeks and include most users. To avoid skew, its requests are never
    collected into one partition: a single scan pre-aggregates them into one span per user and slot,
    from which both the sessions and their distinct user counts are derived.
    """
    request = F.struct("logged_at", "log_id", "endpoint")
    user_spans = aggregate_activity_spans(
        logs,
        "ip_address",
        gap,
        record_count(),
        error_count(),
        suspicious_count(),
        F.min(request).alias("entry"),
        F.max(request).alias("exit"),
        per=["user_name"],
    )
    user_spans = materialize(user_spans, "user-spans")
    agg_exprs = [
        *[F.min(name).alias(name) for name in ("started_at", "entry")],
        *[F.max(name).alias(name) for name in ("ended_at", "exit")],
        *sums("records", "errors", "suspicious"),
    ]
    spans = user_spans.groupBy("ip_address", "slot").agg(*agg_exprs)
    spans = materialize(with_session_start(spans, "ip_address", gap), "address-spans")
    session_keys = ["ip_address", "session_start"]
    slot_users = user_spans.select("ip_address", "slot", "user_name").dropna()
    slot_sessions = spans.select(*session_keys, "slot")
    user_counts = (
        join_lookup(
            slot_users, slot_sessions, ["ip_address", "slot"], salt_from="user_name"
        )
        .groupBy(*session_keys)
        .agg(F.count_distinct("user_name").alias("users"))
    )
    sessions = spans.groupBy(*session_keys).agg(*agg_exprs)
    return sessions.join(user_counts, session_keys, "left").select(
        "ip_address",
        "started_at",
        "ended_at",
        "records",
        F.coalesce("users", F.lit(0)).alias("users"),
        "errors",
        "suspicious",
        F.col("entry.endpoint").alias("entry_endpoint"),
        F.col("exit.endpoint").alias("exit_endpoint"),
    )
