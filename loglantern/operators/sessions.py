"""Sessionization by inactivity gap.

With time slots as long as the session gap, a key's requests in the same slot always share a session.
Requests are therefore aggregated to one span per key and slot before the shuffle, and only the spans
are sorted: at most 48 per day for a 30-minute gap, regardless of the key's volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.times import slot_number

SESSION_GAP = timedelta(minutes=30)


def aggregate_activity_spans(
    logs: DataFrame,
    key: str,
    gap: timedelta,
    *measures: Column,
    per: Sequence[str] = ()
) -> DataFrame:
    """Group by `key`, `slot` and the `per` columns, returning `started_at`, `ended_at` and the given aggregates."""
    return (
        logs.filter(F.col(key).isNotNull() & F.col("logged_at").isNotNull())
        .groupBy(key, slot_number(gap).alias("slot"), *per)
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            *measures
        )
    )


def with_session_start(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add `session_start`, shared by a key's spans that overlap or are at most `gap` apart."""
    key_window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        F.col("started_at") > prev_max_end + F.lit(gap)
    )
    return (
        spans.withColumn("_opening", F.when(is_new_session, F.col("started_at")))
        .withColumn("session_start", F.max("_opening").over(key_window))
        .drop("_opening")
    )
