"""Session conversion funnel: browse, order, payment."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.requests import is_success
from loglantern.functions.times import log_date, slot_number
from loglantern.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    with_session_start,
)
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import materialize
from loglantern.reports.routes import filter_by_route_kind, with_route

_SESSION_KEYS = ["user_name", "session_start"]


def purchase_funnel(
    logs: DataFrame, routes: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count sessions and how many browsed, then ordered, then paid, by the date and device of their first request.

    A user's session ends after inactivity longer than `gap`. Only successful requests count as steps, steps need
    not be consecutive, and `log_id` breaks timestamp ties. Requests with a null user or timestamp are excluded.

    A session's requests are never sorted or collected into one partition. Its first browse and last payment come
    from pre-aggregated activity spans, and each order is compared against those two bounds.
    """
    logs = logs.dropna(subset=["user_name", "logged_at"])
    sort_key = F.struct("logged_at", "log_id")
    spans = aggregate_activity_spans(
        with_route(logs, routes, "kind"),
        "user_name",
        gap,
        F.min(F.struct("logged_at", "log_id", "device")).alias("entry"),
        F.min(F.when(is_success() & (F.col("kind") == "browse"), sort_key)).alias(
            "first_browse"
        ),
        F.max(F.when(is_success() & (F.col("kind") == "payment"), sort_key)).alias(
            "last_payment"
        ),
    )
    session_window = Window.partitionBy(*_SESSION_KEYS)
    spans = with_session_start(spans, "user_name", gap).select(
        *_SESSION_KEYS,
        "slot",
        F.min("entry").over(session_window)["device"].alias("device"),
        F.min("first_browse").over(session_window).alias("first_browse"),
        F.max("last_payment").over(session_window).alias("last_payment"),
    )
    spans = materialize(spans, "funnel-spans")

    orders = filter_by_route_kind(logs.filter(is_success()), routes, "order")
    orders = orders.select(
        "user_name", slot_number(gap).alias("slot"), "logged_at", "log_id"
    )
    orders = (
        join_lookup(orders, spans, ["user_name", "slot"], salt_from="log_id")
        .filter(sort_key > F.col("first_browse"))
        .select(
            *_SESSION_KEYS,
            "device",
            F.lit(True).alias("ordered"),
            (sort_key < F.col("last_payment")).alias("paid"),
        )
    )
    steps = ["browsed", "ordered", "paid"]
    return (
        spans.select(
            *_SESSION_KEYS, "device", F.col("first_browse").isNotNull().alias("browsed")
        )
        .unionByName(orders, allowMissingColumns=True)
        .groupBy(*_SESSION_KEYS, "device")
        .agg(*[F.bool_or(step).alias(step) for step in steps])
        .groupBy(log_date("session_start"), "device")
        .agg(
            F.count("*").alias("visits"),
            *[F.count_if(step).alias(step) for step in steps],
        )
        .withColumn("conversion", F.col("paid") / F.col("visits"))
    )
