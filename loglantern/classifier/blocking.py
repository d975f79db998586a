"""Simulate temporary IP blocks after alerts to measure the attacks stopped and the legitimate users affected."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.requests import is_suspicious
from loglantern.functions.times import HOUR, MICROSECOND, slot_number
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import materialize


def _find_block_starts(requests: DataFrame, duration_micros: int) -> DataFrame:
    """Return `(ip_address, tick, log_id)` for alerts that do not fall within an earlier block.

    Each block depends on the previous one, so each IP's alerts are scanned in time order. Alerts are first
    deduplicated to one per IP and timestamp, and the scan only tracks the end of the current block.
    """

    def filter_block_starts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocked_ip, block_end = None, 0
        for batch in batches:
            start_indices = []
            for i, (ip, tick) in enumerate(
                zip(batch["ip_address"].to_pylist(), batch["tick"].to_pylist())
            ):
                if ip != blocked_ip or tick >= block_end:
                    blocked_ip, block_end = ip, tick + duration_micros
                    start_indices.append(i)
            yield batch.take(pa.array(start_indices, pa.int64()))

    alerts = (
        requests.filter("flagged")
        .groupBy("ip_address", "tick")
        .agg(F.min("log_id").alias("log_id"))
    )
    sorted_alerts = alerts.repartition("ip_address").sortWithinPartitions(
        "ip_address", "tick"
    )
    return sorted_alerts.mapInArrow(filter_block_starts, alerts.schema)


def blocking_impact(scored: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Count blocks, blocked requests, affected normal users and unblocked attacks for each IP with an alert.

    `scored` is the output of `score_logs`. A flagged request outside any block is allowed through and blocks later
    requests from its IP for `duration` (end exclusive); `log_id` breaks timestamp ties. Blocked requests neither
    start nor extend a block. Requests with a null IP address or timestamp are dropped.
    """
    duration_micros = duration // MICROSECOND
    requests = scored.dropna(subset=["ip_address", "logged_at"]).select(
        "ip_address",
        slot_number(MICROSECOND).alias("tick"),
        "log_id",
        "user_name",
        "label",
        "flagged",
    )
    requests = materialize(requests, "verdicts")
    sort_key = F.struct("tick", "log_id")
    time_bucket = F.call_function("div", F.col("tick"), F.lit(duration_micros))

    # Buckets are one block long, so each overlaps at most two blocks: one starting in it and one from the previous bucket.
    blocks_by_bucket = (
        _find_block_starts(requests, duration_micros)
        .withColumn("slot", F.explode(F.array(time_bucket, time_bucket + 1)))
        .groupBy("ip_address", "slot")
        .agg(F.collect_list(sort_key).alias("starts"))
    )
    requests = join_lookup(
        requests.withColumn("slot", time_bucket),
        materialize(blocks_by_bucket, "blocks"),
        ["ip_address", "slot"],
        "log_id",
        how="left",
    )

    def is_within_block(block_start: Column) -> Column:
        return (sort_key > block_start) & (
            F.col("tick") < block_start["tick"] + duration_micros
        )

    blocked = F.col("blocked")
    suspicious = is_suspicious()
    return (
        requests.withColumn(
            "blocked", F.exists("starts", is_within_block).eqNullSafe(True)
        )
        .groupBy("ip_address")
        .agg(
            F.count_if(F.array_contains("starts", sort_key)).alias("blocks"),
            F.count_if(blocked & suspicious).alias("blocked_suspicious"),
            F.count_if(blocked & ~suspicious).alias("blocked_normal"),
            F.count_distinct(F.when(blocked & ~suspicious, F.col("user_name"))).alias(
                "users_hit"
            ),
            F.count_if(~blocked & suspicious).alias("passed_suspicious"),
        )
        .filter(F.col("blocks") > 0)
    )
