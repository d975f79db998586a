"""Broadcast and partitioning decisions based on DataFrame size."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loglantern.errors import InputError

BROADCAST_LIMIT_BYTES = 10 << 20

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20
# Typical maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20
# Below this much compressed input, task startup overhead outweighs the gain in parallelism.
_MIN_TASK_BYTES = 128 << 10


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_input_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast."""
    return estimate_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough.

    A larger DataFrame is returned unchanged and uses a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame, raising `InputError` rather than truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InputError(
            f"There are more than {limit:,} {description}, which is more than this job can hold."
        )
    return rows


def _has_enough_partitions(df: DataFrame, size_bytes: int, cores: int) -> bool:
    if size_bytes < cores * _MIN_SPLIT_BYTES:
        return False
    if size_bytes >= cores * _ROW_GROUP_BYTES or len(df.inputFiles()) >= cores:
        return True
    # A few mid-sized files may each contain a single row group, which leaves most of their splits empty.
    return 2 * df.select(F.spark_partition_id()).distinct().count() > cores


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    An input that already has enough partitions is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = min(estimate_bytes(df), _estimate_input_bytes(df))
    tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df
        if tasks < 2 or _has_enough_partitions(df, size_bytes, cores)
        else df.repartition(tasks, *unique_key)
    )


def choose_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer if the input is too small to need that many.

    Intended for streaming state, whose partitions adaptive query execution does not coalesce.
    """
    spark = df.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        _estimate_input_bytes(df) // _MIN_SPLIT_BYTES,
    )
    return min(max_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
