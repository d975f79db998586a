"""Traffic and error time series. Requests are aggregated into fixed time slots before any sorting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.measures import record_count, sums
from loglantern.functions.requests import is_client_error, is_server_error
from loglantern.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    log_date,
    slot_number,
    slot_start,
)
from loglantern.operators.ranking import with_running_totals
from loglantern.operators.sliding import with_trailing_sums
from loglantern.plans.scratch import materialize
from loglantern.plans.sizing import broadcast_if_small

OUTAGE_SLOT = timedelta(minutes=5)
OUTAGE_ERROR_PERCENT = 20


def _aggregate_by_slot(
    logs: DataFrame, width: timedelta, *agg_exprs: Column
) -> DataFrame:
    timestamped_logs = logs.filter(F.col("logged_at").isNotNull())
    return timestamped_logs.groupBy(slot_number(width).alias("slot")).agg(
        record_count(), *agg_exprs
    )


def traffic_peaks(logs: DataFrame) -> DataFrame:
    """Find the peak hour and minute of each date, breaking ties by earliest time."""

    def find_peak(time_col: str) -> Column:
        return F.min(
            F.struct((-F.col("records")).alias("rank"), F.col(time_col).alias("at"))
        )

    minute_stats = _aggregate_by_slot(logs, MINUTE).withColumn(
        "minute", slot_start(MINUTE, F.col("slot"))
    )
    hourly_stats = minute_stats.groupBy(
        log_date("minute"), F.hour("minute").alias("hour")
    ).agg(*sums("records"), find_peak("minute").alias("minute"))
    daily_stats = hourly_stats.groupBy("log_date").agg(
        *sums("records"),
        find_peak("hour").alias("hour"),
        F.min("minute").alias("minute"),
    )
    return daily_stats.select(
        "log_date",
        "records",
        F.col("hour.at").alias("peak_hour"),
        (-F.col("hour.rank")).alias("peak_hour_records"),
        F.col("minute.at").alias("peak_minute"),
        (-F.col("minute.rank")).alias("peak_minute_records"),
        (-F.col("hour.rank") / (F.col("records") / (DAY // HOUR))).alias(
            "peak_to_mean"
        ),
    )


def hourly_error_rate(logs: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Compute each clock hour's error rate and the baseline rate over the preceding `lookback` window."""
    hourly_stats = _aggregate_by_slot(
        logs,
        HOUR,
        F.count_if(is_client_error()).alias("client_errors"),
        F.count_if(is_server_error()).alias("server_errors"),
    ).withColumns(
        {
            "hour_start": slot_start(HOUR, F.col("slot")),
            "errors": F.col("client_errors") + F.col("server_errors"),
        }
    )
    sum_cols = {"prior_errors": "errors", "prior_records": "records"}
    return with_trailing_sums(
        hourly_stats, [], "hour_start", lookback, sum_cols, include_own_time=False
    ).select(
        "hour_start",
        "records",
        "client_errors",
        "server_errors",
        (F.col("errors") / F.col("records")).alias("error_rate"),
        F.try_divide("prior_errors", "prior_records").alias("prior_error_rate"),
    )


def server_error_episodes(
    logs: DataFrame,
    width: timedelta = OUTAGE_SLOT,
    threshold_pct: int = OUTAGE_ERROR_PERCENT,
) -> DataFrame:
    """Detect outages (consecutive slots with a server error rate above `threshold_pct`) and count affected users."""
    slot = F.col("slot")
    slots = _aggregate_by_slot(
        logs, width, F.count_if(is_server_error()).alias("server_errors")
    )
    outage_slots = slots.filter(
        F.col("server_errors") * 100 > F.col("records") * threshold_pct
    ).withColumn("one", F.lit(1))
    # Gaps and islands: slot number minus row number is constant across consecutive outage slots.
    numbered_slots = with_running_totals(
        outage_slots, [], slot, F.shiftright(slot, 12), {"position": "one"}
    )
    outage_slots = materialize(
        numbered_slots.withColumn("episode", slot - F.col("position")), "outage-slots"
    )

    affected_users = (
        logs.filter(is_server_error() & F.col("user_name").isNotNull())
        .select(slot_number(width).alias("slot"), "user_name")
        .join(broadcast_if_small(outage_slots), "slot")
        .groupBy("episode")
        .agg(F.count_distinct("user_name").alias("users_hit"))
    )
    episodes = outage_slots.groupBy("episode").agg(
        slot_start(width, F.min(slot)).alias("started_at"),
        slot_start(width, F.max(slot) + 1).alias("ended_at"),
        *sums("records", "server_errors"),
    )
    return (
        episodes.join(affected_users, "episode", "left")
        .fillna(0, ["users_hit"])
        .drop("episode")
    )
