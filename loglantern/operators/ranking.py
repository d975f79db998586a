"""Top-k, running totals and exact percentiles without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.plans.scratch import materialize

_VALUES_PER_BLOCK = 1 << 16


def top_k_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their row number in `place`.

    Spark plans a filtered row number as a limit on both sides of the shuffle, so each task shuffles
    at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    block: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running sums per group, ordered by `order`; `totals` maps output names to source columns.

    `block` splits each group into ranges and must be non-decreasing in `order`. Rows are summed
    within their block, so the group-level window processes only one subtotal per block.
    Rows that tie in `order` get the same totals.
    """
    blocked_df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocked_df.groupBy(*block_keys)
        .agg(*[F.sum(source).alias(name) for name, source in totals.items()])
        .select(
            *[F.col(key).alias(f"_of_{key}") for key in block_keys],
            *[
                F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in totals
            ],
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order)
    join_condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in block_keys]
    )
    return (
        blocked_df.withColumns(
            {name: F.sum(source).over(block_window) for name, source in totals.items()}
        )
        .join(offsets, join_condition)
        .select(
            *df.columns,
            *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in totals],
        )
    )


def with_dense_index(
    df: DataFrame, key: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive zero-based `index` over each group's unique keys, independent of file layout."""
    key_hash = F.xxhash64(key)
    indexed_df = with_running_totals(
        df.withColumn("_one", F.lit(1)),
        keys=group_keys,
        order=F.struct(key_hash, key),
        block=F.shiftright(key_hash, 52),
        totals={"index": "_one"},
    )
    return indexed_df.select(*df.columns, (F.col("index") - 1).alias("index"))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer column per group, with the group size in `records`.

    Rows are read once and aggregated into a histogram before the shuffle, so downstream work scales
    with the number of distinct values rather than the row count.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    histogram = materialize(histogram, "histogram")
    ranked = with_running_totals(
        histogram,
        keys,
        F.col(value_col),
        F.floor(F.col(value_col) / _VALUES_PER_BLOCK),
        {"_rank": "_rows"},
    )
    sizes = histogram.groupBy(*[F.col(key).alias(f"_of_{key}") for key in keys]).agg(
        F.sum("_rows").alias("records")
    )
    return (
        ranked.join(sizes, [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys])
        .groupBy(*keys, "records")
        .agg(
            *[
                F.min(
                    F.when(
                        F.col("_rank") * 100 >= F.col("records") * percentile,
                        F.col(value_col),
                    )
                ).alias(name)
                for name, percentile in percentiles.items()
            ]
        )
    )
