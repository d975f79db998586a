"""Streaming ingestion of raw log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loglantern.functions.measures import record_count, suspicious_count
from loglantern.functions.times import log_date
from loglantern.ingest.lines import (
    CHECKED_SCHEMA,
    validate_lines,
    drop_redundant_raw_text,
    loaded_records,
    quarantined_lines,
)
from loglantern.sources.tables import read_output
from loglantern.streaming.job import StreamingJob


class LineIngest(StreamingJob):
    """Ingests each line exactly once, either as a typed record or quarantined with its raw text.

    Both go to one file sink partitioned by `verdict`, so each micro-batch is parsed once and committed
    atomically. Lines may be redelivered at any time, so the deduplication state keeps every line ID, but no other data.
    """

    def writer(self, source: DataFrame) -> DataStreamWriter:
        validated_df = drop_redundant_raw_text(
            validate_lines(source.dropDuplicates(["line_id"]))
        )
        return (
            validated_df.writeStream.format("parquet")
            .partitionBy("verdict")
            .option("path", f"{self.folder}/lines")
        )

    def read(self) -> DataFrame:
        return read_output(self.spark, f"{self.folder}/lines", CHECKED_SCHEMA)

    def records(self) -> DataFrame:
        """Return the typed log records."""
        return loaded_records(self.read())

    def quarantine(self) -> DataFrame:
        """Return the lines that failed validation, with their raw text and `verdict`."""
        return quarantined_lines(self.read())


def verdict_counts(validated_df: DataFrame) -> DataFrame:
    """Count ingested lines and suspicious records per `verdict` and date."""
    counts = validated_df.groupBy("verdict", log_date()).agg(
        record_count(), suspicious_count()
    )
    return counts.withColumnRenamed("records", "lines")
