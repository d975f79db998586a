"""Mix sources according to target weights using a proportionate-fair schedule.

Each source is shuffled and split into blocks. The mix is a sequence of slots, each assigned one block in
earliest-deadline-first order. After any number of slots, every source deviates from its target share by
less than one block. Weights are never rounded, so this bound holds for a corpus of any size.

With integer quotas the schedule is periodic. Tasks compute one cycle and a join assigns each block its
slot, which avoids a single-partition sort of the corpus or of any source.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.llm.fair_schedule import FairSchedule
from loglantern.llm.frames import unpack_row
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import materialize
from loglantern.plans.sizing import broadcast_if_small, collect_bounded
from loglantern.sources.tables import local_table

Weights = Mapping[str | None, float]

_MAX_SOURCES = 100_000

# Each shuffled source is split into 2 ** 12 hash-range buckets (`lane`) whose rows are numbered independently.
_LANE_BITS = 12


def tempered_weights(blocks: Mapping[str | None, int]) -> Weights:
    """Weight sources by block count, with square-root dampening for those larger than the mean."""
    mean_blocks = sum(blocks.values()) / max(len(blocks), 1)
    return {
        source: min(size, math.ceil(math.sqrt(size * mean_blocks)))
        for source, size in blocks.items()
    }


def compute_cycle_quotas(shares: Sequence[Fraction]) -> list[int]:
    """Return each share's slot count in the shortest cycle that represents all shares exactly."""
    cycle_length = math.lcm(*[share.denominator for share in shares])
    return [int(share * cycle_length) for share in shares]


def _normalize_weights(
    weights: Weights, blocks: Mapping[str | None, int]
) -> dict[str | None, Fraction]:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise InputError("Target weights must be finite and not negative.")
    active_sources = sorted(
        (name for name in blocks if weights.get(name)),
        key=lambda name: (name is None, name),
    )
    exact_weights = {name: Fraction(str(weights[name])) for name in active_sources}
    total = sum(exact_weights.values())
    return {name: weight / total for name, weight in exact_weights.items()}


def _join_source_lookup(
    df: DataFrame, lookup: DataFrame, extra_condition: Column
) -> DataFrame:
    join_condition = F.col("source").eqNullSafe(F.col("of_source")) & extra_condition
    return df.join(
        lookup.withColumnRenamed("source", "of_source"), join_condition, "left"
    ).drop("of_source")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Mapping[str | None, int]], Weights] = tempered_weights,
    block_size: int = 8,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a weighted interleaving of the sources.

    `weights` maps sources to target weights, or is a function that derives them from per-source block counts.
    A block holds `block_size` documents, or `block_size` units if `size` gives each document's size (e.g. in
    tokens). A document belongs to the block in which it starts. A source's last block may be partial.

    Returns every row with `target_weight`, `block`, `release`, `deadline`, `slot`, `position` (a unique sort
    key for reading) and `in_mix`. The mix ends once any source can no longer supply its share; later rows have
    `in_mix` false. Rows from sources without a weight have `in_mix` false and null schedule columns. The computed
    cycle is capped at the total block count, which covers any mix; rows past the cap also get a null schedule.

    A null source is treated like any other, and the weights of absent sources are redistributed. Texts are not
    inspected. Duplicate rows and rows with null or duplicate ids each get a position, with ties broken
    arbitrarily. A size that is null or below 1 counts as 1. Output columns overwrite input columns of the same
    name. Empty input produces empty output.
    """
    spark = docs.sparkSession
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id")
    bucketed = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        F.greatest(F.lit(1), F.lit(1) if size is None else size)
        .cast("long")
        .alias("units"),
        shuffle_key.alias("draw"),
        F.shiftright(shuffle_key, 64 - _LANE_BITS).alias("lane"),
    )
    buckets = bucketed.groupBy("source", F.col("lane").alias("of_lane")).agg(
        F.sum("units").alias("lane_units")
    )
    bucket_end = F.sum("lane_units").over(
        Window.partitionBy("source").orderBy("of_lane")
    )
    buckets = materialize(
        buckets.withColumn("lane_start", bucket_end - F.col("lane_units")), "lanes"
    )
    source_totals = collect_bounded(
        buckets.groupBy("source").sum("lane_units"), _MAX_SOURCES, "sources"
    )

    block_counts = {source: -(-units // block_size) for source, units in source_totals}
    shares = _normalize_weights(
        weights(block_counts) if callable(weights) else weights, block_counts
    )
    mix_length = min(
        (block_counts[name] // share for name, share in shares.items()), default=0
    )
    schedule = FairSchedule(compute_cycle_quotas(list(shares.values())))
    cycle_length = min(schedule.period, sum(block_counts.values()))
    cycle = materialize(schedule.table(spark, cycle_length), "cycle")
    targets = [
        (
            name,
            source_no,
            float(share),
            quota if cycle_length == schedule.period else cycle_length,
        )
        for source_no, ((name, share), quota) in enumerate(
            zip(shares.items(), schedule.quotas)
        )
    ]
    targets = F.broadcast(
        local_table(
            spark, targets, "source string, source_no long, share double, turns long"
        )
    )

    bucket_window = (
        Window.partitionBy("source", "lane")
        .orderBy("draw", "units")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_blocks = (
        _join_source_lookup(
            bucketed, broadcast_if_small(buckets), F.col("lane") == F.col("of_lane")
        )
        .withColumn(
            "start",
            F.col("lane_start") + F.sum("units").over(bucket_window) - F.col("units"),
        )
        .withColumn("block", F.expr(f"start div {block_size:d}"))
    )
    with_blocks = _join_source_lookup(with_blocks, targets, F.lit(True)).withColumn(
        "turn", F.col("block") % F.col("turns")
    )
    scheduled = join_lookup(
        with_blocks, cycle, ["source_no", "turn"], salt_from="start", how="left"
    )
    cycle_start = F.expr("block div turns") * cycle_length
    slot = cycle_start + F.col("slot")
    return unpack_row(
        scheduled,
        target_weight=F.col("share"),
        block=F.col("block"),
        release=cycle_start + F.col("release"),
        deadline=cycle_start + F.col("deadline"),
        slot=slot,
        position=slot * block_size + F.col("start") % block_size,
        in_mix=F.coalesce(slot < mix_length, F.lit(False)),
    )
