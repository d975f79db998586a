"""Stateful streaming aggregations. Each micro-batch upserts only the aggregates that changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.measures import (
    error_count,
    record_count,
    sums,
    suspicious_count,
)
from loglantern.reports import dashboard
from loglantern.sources.keyed_table import KeyedTable
from loglantern.streaming.job import UpsertJob


class StreamingDashboard(UpsertJob):
    """Incrementally updates every dashboard panel.

    Counts never decrease, so an item can only enter a top-N list in a batch that updates it. Each report
    is therefore built from the previous report and the updated aggregates, without scanning all aggregates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "section string, item string, records bigint, avg double, max double, min double"
        self.report = KeyedTable(spark, f"{folder}/report", schema, ("section",))

    def changes(self, source_df: DataFrame) -> DataFrame:
        return dashboard.tally(source_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = dashboard.truncate_top_lists(batch_df).unionByName(
            self.report.read(batch_id)
        )
        latest_metrics = F.max(F.struct("records", "avg", "max", "min")).alias("tally")
        latest_df = (
            candidates_df.groupBy("section", "item")
            .agg(latest_metrics)
            .select("section", "item", "tally.*")
        )
        # Force a shuffle so that the single write task does not also sort every upstream partition.
        self.report.upsert(
            batch_id, dashboard.truncate_top_lists(latest_df).repartition(1)
        )

    def read(self) -> DataFrame:
        return dashboard.present(self.report.read())


class ErrorWindows(UpsertJob):
    """Computes error rate and response time over ten-minute windows that slide every five minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "window_start timestamp_ntz, records bigint, errors bigint, error_rate double, avg_ms double, max_ms bigint"
        self.windows = KeyedTable(spark, f"{folder}/windows", schema, ("window_start",))

    def changes(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.groupBy(F.window("logged_at", "10 minutes", "5 minutes"))
            .agg(
                record_count(),
                error_count(),
                F.avg("response_time").alias("avg_ms"),
                F.max("response_time").alias("max_ms"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "error_rate": F.col("errors") / F.col("records"),
                }
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.windows.read()


class AddressProfiles(UpsertJob):
    """Maintains a profile per client IP address. The latest request is chosen by event time, not arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "ip_address string, records bigint, errors bigint, suspicious bigint, bytes_sent bigint, "
            "first_seen timestamp_ntz, last_seen timestamp_ntz, last_user string, last_endpoint string"
        )
        self.profiles = KeyedTable(spark, f"{folder}/profiles", schema, ("ip_address",))

    def changes(self, source_df: DataFrame) -> DataFrame:
        request = F.when(
            F.col("logged_at").isNotNull(),
            F.struct("logged_at", "log_id", "user_name", "endpoint"),
        )
        return (
            source_df.filter(F.col("ip_address").isNotNull())
            .groupBy("ip_address")
            .agg(
                record_count(),
                error_count(),
                suspicious_count(),
                *sums("bytes_sent"),
                F.min("logged_at").alias("first_seen"),
                F.max(request)["logged_at"].alias("last_seen"),
                F.max(request)["user_name"].alias("last_user"),
                F.max(request)["endpoint"].alias("last_endpoint"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profiles.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.profiles.read()
