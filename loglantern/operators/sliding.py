"""Exact sums and distinct counts over sliding time windows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.times import MICROSECOND, slot_number, slot_start

_WINDOWS_PER_BLOCK = 12


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    totals: Mapping[str, str],
    include_own_time: bool = True,
) -> DataFrame:
    """Add sums over a trailing window of `duration`; `totals` maps output names to source columns.

    `df` should be aggregated to one row per key and timestamp. The window for a row at time `t` is
    `(t - duration, t]`, or `[t - duration, t)` if `include_own_time` is false.

    Each key's rows are split into time blocks that are summed independently, so a hot key is spread
    across tasks. Each block includes a copy of the previous block's last window. A sliding sum is the
    difference of two running sums, so its cost does not depend on the number of rows in the window.
    """
    window_micros = duration // MICROSECOND
    end = 0 if include_own_time else -1
    block_window = Window.partitionBy(*keys, "_block").orderBy("_tick")

    def get_block_id(time_micros: Column) -> Column:
        return F.call_function(
            "div", time_micros, F.lit(window_micros * _WINDOWS_PER_BLOCK)
        )

    def running_sum(source: str, offset: int) -> Column:
        return F.coalesce(
            F.sum(source).over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    time_micros = F.col("_tick")
    return (
        df.withColumn("_tick", slot_number(MICROSECOND, time_col))
        .withColumn(
            "_block",
            F.explode(
                F.sequence(
                    get_block_id(time_micros), get_block_id(time_micros + window_micros)
                )
            ),
        )
        .withColumns(
            {
                name: running_sum(source, end)
                - running_sum(source, end - window_micros)
                for name, source in totals.items()
            }
        )
        .filter(F.col("_block") == get_block_id(time_micros))
        .drop("_tick", "_block")
    )


def with_trailing_distinct(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    counts: Mapping[str, str],
) -> DataFrame:
    """Add to `df` the per-key count of distinct non-null values in `events` over `(t - duration, t]`.

    `t` is the row's timestamp. `counts` maps output names to columns of `events`, which must share a type.

    No value sets are collected. Within a time slot of length `duration`, a value counts until its last occurrence
    in the previous slot expires, and again from its first occurrence in the current slot. This yields at most
    three +1/-1 deltas per value, and a running sum of the deltas within each slot gives the count.
    """
    ts = F.col(time_col)
    slot_offset = F.col("_carried")
    occurrences = (
        events.unpivot([*keys, time_col], list(counts.values()), "_column", "_value")
        .filter(F.col("_value").isNotNull())
        .withColumn("_carried", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            *keys,
            "_column",
            "_value",
            (slot_number(duration, time_col) + slot_offset).alias("_slot")
        )
        .agg(
            F.min(F.when(slot_offset == 0, ts)).alias("_first"),
            F.max(F.when(slot_offset == 1, ts)).alias("_last_before"),
        )
    )
    first_seen = F.col("_first")
    expires_at = F.col("_last_before") + F.lit(duration)
    stays_active = (first_seen <= expires_at).eqNullSafe(True)
    carryover_start = F.when(
        expires_at.isNotNull(), slot_start(duration, F.col("_slot"))
    )
    changes = [
        (carryover_start, 1),
        (F.when(~stays_active, expires_at), -1),
        (F.when(~stays_active, first_seen), 1),
    ]
    changes = F.array(
        *[
            F.struct(time.alias(time_col), F.lit(delta).alias("_step"))
            for time, delta in changes
        ]
    )
    totals = [
        F.sum(F.when(F.col("_column") == source, F.col("_step"))).alias(name)
        for name, source in counts.items()
    ]
    deltas = (
        occurrences.select(*keys, "_column", F.inline(changes))
        .filter(ts.isNotNull())
        .groupBy(*keys, time_col)
        .agg(*totals)
    )
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(time_col)
    return (
        df.withColumn("_asked", F.lit(True))
        .unionByName(deltas, allowMissingColumns=True)
        .withColumn("_slot", slot_number(duration, time_col))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(slot_window), F.lit(0))
                for name in counts
            }
        )
        .filter("_asked")
        .drop("_asked", "_slot")
    )
