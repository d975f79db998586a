"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.sources.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="loglantern-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise InputError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(_get_local_scratch_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager for a new scratch subdirectory that is deleted on exit."""
    return temporary_folder(spark, get_scratch_root(spark), purpose)


def write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, survives executor loss and provides accurate size statistics for join
    planning. As with a checkpoint, the files are retained because a lazy result may depend on them.
    """
    return write_and_reload(frame, new_scratch_path(frame.sparkSession, purpose))


@contextmanager
def materialized(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits."""
    with scratch_folder(frame.sparkSession, purpose) as scratch_dir:
        yield write_and_reload(frame, f"{scratch_dir}/rows")


def write_with_metrics(
    frame: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `write_and_reload`, but also return the row count (`rows`) and `metrics` observed during the write."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    reloaded_df = write_and_reload(
        frame.observe(observation, F.count(F.lit(1)).alias("rows"), *metric_exprs), path
    )
    return reloaded_df, observation.get
