"""A log store that retains recent raw requests and rolls older ones up into hourly summaries."""

import json
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.functions.measures import record_count, sums, suspicious_count
from loglantern.functions.times import HOUR, log_date, slot_number, slot_start
from loglantern.plans.scratch import materialized
from loglantern.schema import LOG_TYPES, TABLE_SCHEMAS
from loglantern.sources import files
from loglantern.sources.keyed_table import KeyedTable

_GROUP_KEYS = ("hour_start", "method", "status_code")
_SUMMARY_SCHEMA = (
    "hour_start timestamp_ntz, method string, status_code string, records bigint, suspicious bigint, "
    "timed bigint, total_ms decimal(38, 0), min_ms bigint, max_ms bigint"
)


def _aggregate_hourly(logs: DataFrame) -> DataFrame:
    return logs.groupBy(
        slot_start(HOUR, slot_number(HOUR)).alias("hour_start"), "method", "status_code"
    ).agg(
        record_count(),
        suspicious_count(),
        F.count("response_time").alias("timed"),
        F.sum(F.col("response_time").cast("decimal(38, 0)")).alias("total_ms"),
        F.min("response_time").alias("min_ms"),
        F.max("response_time").alias("max_ms"),
    )


def _merged(summaries: DataFrame) -> DataFrame:
    min_max_aggs = F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms")
    return summaries.groupBy(*_GROUP_KEYS).agg(
        *sums("records", "suspicious", "timed", "total_ms"), *min_max_aggs
    )


def _id_bitmap_bucket() -> Column:
    return F.shiftright("log_id", 6).alias("cell")


def _id_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(log_id & 63))")


def _is_partition_expired(partition: str, cutoff: date) -> bool:
    partition_value = partition.rpartition("=")[2]
    return partition_value[0].isdigit() and date.fromisoformat(partition_value) < cutoff


def split_backfill_batches(logs: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the logs into `num_batches` contiguous `log_id` ranges for a backfill."""
    min_id, max_id = logs.agg(F.min("log_id"), F.max("log_id")).fillna(0).first()
    for start, end in pairwise(
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ):
        yield logs.filter(F.col("log_id").between(start, end - 1))


class RetentionStore:
    """Store raw requests from a cutoff date onward, and summaries by hour, method and status before it.

    Each request is written once, partitioned by run and date, and read back once when that date expires.
    A bitmap tracks every loaded `log_id`, so batches may overlap or be replayed at any time.

    A run commits by writing its version of the summaries last. An uncommitted run is invisible to readers
    and is replaced by the next run. The same commit logically deletes expired requests; their partitions
    are then listed by `expired_folders()`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.loaded = KeyedTable(spark, f"{path}/loaded", "cell bigint, bits bigint")
        self.summaries = KeyedTable(
            spark,
            f"{path}/summaries",
            _SUMMARY_SCHEMA,
            _GROUP_KEYS,
            period=("hour_start",) * 2,
        )

    def apply(self, logs: DataFrame, cutoff: date) -> None:
        """Load new requests, and replace all requests logged before `cutoff` with summaries.

        The cutoff never moves backward, so a late request for an expired hour is merged into its summary. Requests
        with a null timestamp never expire, and missing columns are treated as null. Every request needs a `log_id`.
        """
        version = self.summaries.next_version()
        previous_cutoff, partitions = self._state(version)
        cutoff = max(cutoff, previous_cutoff)
        new_logs = self._admit(version, logs)
        is_expired = (log_date() < cutoff).eqNullSafe(True)

        retained = [
            partition
            for partition in partitions
            if not _is_partition_expired(partition, cutoff)
        ]
        state = {
            "cut_off": cutoff.isoformat(),
            "folders": retained + self._write(version, new_logs.filter(~is_expired)),
        }
        files.write_text_file(self.spark, self._state_path(version), json.dumps(state))

        expiring = self._read(
            [
                partition
                for partition in partitions
                if _is_partition_expired(partition, cutoff)
            ]
        )
        with materialized(
            _aggregate_hourly(expiring.unionByName(new_logs.filter(is_expired))),
            "expiring",
        ) as new_summaries:
            dates = [
                row.log_date
                for row in new_summaries.select(log_date("hour_start"))
                .distinct()
                .collect()
            ]
            self.summaries.upsert(
                version,
                _merged(new_summaries.unionByName(self.summaries.read(version, dates))),
            )

    def requests(self) -> DataFrame:
        """Return the unexpired requests with all their fields."""
        return self._read(self._state(self.summaries.next_version())[1])

    def hourly_traffic(self) -> DataFrame:
        """Summarize requests, attacks and response times by hour, method and status; `tier` is `summary` or `raw`."""
        version = self.summaries.next_version()
        raw = _aggregate_hourly(self._read(self._state(version)[1])).withColumn(
            "tier", F.lit("raw")
        )
        tiers = (
            self.summaries.read(version)
            .withColumn("tier", F.lit("summary"))
            .unionByName(raw)
        )
        avg_ms = F.try_divide(F.col("total_ms").cast("double"), "timed").alias("avg_ms")
        return tiers.select(
            "tier", *_GROUP_KEYS, "records", "suspicious", avg_ms, "min_ms", "max_ms"
        )

    def expired_folders(self) -> list[str]:
        """List the directories that are safe to delete, including expired request partitions."""
        version = self.summaries.next_version()
        attempts = [
            name
            for name in files.names_in(self.spark, f"{self.path}/requests")
            if name < f"{version:08d}"
        ]
        unreferenced = {
            partition for name in attempts for partition in self._date_folders(name)
        } - set(self._state(version)[1])
        superseded = self.loaded.expired_folders() + self.summaries.expired_folders()
        return [
            f"{self.path}/requests/{partition}" for partition in sorted(unreferenced)
        ] + superseded

    def _state_path(self, version: int) -> str:
        return f"{self.path}/runs/{version:08d}.json"

    def _state(self, before_version: int) -> tuple[date, list[str]]:
        """Return the cutoff and raw request partitions of the version preceding `before_version`."""
        if not before_version:
            return date.min, []
        state = json.loads(
            files.read_text_file(self.spark, self._state_path(before_version - 1))
        )
        return date.fromisoformat(state["cut_off"]), state["folders"]

    def _admit(self, version: int, logs: DataFrame) -> DataFrame:
        """Return the requests that no earlier run has loaded, and record their ids in the bitmap."""
        logs = (
            self._read([])
            .unionByName(logs, allowMissingColumns=True)
            .select(*LOG_TYPES, _id_bitmap_bucket())
        )
        min_bucket, max_bucket, null_id_count = logs.agg(
            F.min("cell"), F.max("cell"), F.count_if(F.isnull("log_id"))
        ).first()
        if null_id_count:
            raise InputError(
                f"{null_id_count:,} requests have no log_id, so the store cannot tell whether they are new."
            )
        bitmap = self.loaded.read(version).filter(
            F.col("cell").between(min_bucket, max_bucket)
        )
        bitmap = bitmap.groupBy("cell").agg(F.bit_or("bits").alias("bits"))
        new_logs = logs.join(bitmap, "cell", "left").filter(
            F.coalesce("bits", F.lit(0)).bitwiseAND(_id_bitmask()) == 0
        )
        self.loaded.upsert(
            version, new_logs.groupBy("cell").agg(F.bit_or(_id_bitmask()).alias("bits"))
        )
        return new_logs.select(*LOG_TYPES)

    def _write(self, version: int, logs: DataFrame) -> list[str]:
        attempt = f"{version:08d}-{uuid4().hex}"
        dated_logs = logs.select("*", log_date()).hint("rebalance", "log_date")
        dated_logs.write.partitionBy("log_date").parquet(
            f"{self.path}/requests/{attempt}"
        )
        return self._date_folders(attempt)

    def _date_folders(self, attempt: str) -> list[str]:
        names = files.names_in(self.spark, f"{self.path}/requests/{attempt}")
        return [f"{attempt}/{name}" for name in names if name.startswith("log_date=")]

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/requests/{partition}" for partition in partitions]
        return self.spark.read.schema(TABLE_SCHEMAS["request_logs"]).parquet(*paths)
