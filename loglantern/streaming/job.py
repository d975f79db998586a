"""Base classes for streaming jobs, covering output location, checkpointing and query startup."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Late rows are never dropped, so state is never evicted. Use RocksDB to keep it on disk instead of the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _override_query_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config so that a starting query inherits the settings."""
    with _QUERY_START_LOCK:
        overrides = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = partitions
        original_settings = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamingJob(ABC):
    """A streaming job that stores both its results and its checkpoint in `folder`.

    Restarting with the same folder resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Transform the source stream and return a writer for the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored results."""

    def start(
        self,
        source_df: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`, or with the `availableNow` trigger if omitted.

        `partitions` sets the number of state partitions and defaults to the session's shuffle partition count.
        It is fixed on the first start.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(source_df)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with _override_query_settings(self.spark, partitions):
            return writer.start()

    def catch_up(
        self, source_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the stored results."""
        self.start(source_df, partitions=partitions).awaitTermination()
        return self.read()


class UpsertJob(StreamingJob):
    """A streaming job that upserts its results, which Spark's append-only file sink cannot do.

    Spark replays the interrupted micro-batch after a restart, so `store` must be idempotent.
    """

    @abstractmethod
    def changes(self, source_df: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows derived from the source."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the stored results."""

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            self.changes(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
