"""Merge uploads incrementally, replacing a file's stored lines when it is re-uploaded."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.times import time_literal
from loglantern.operators.skew import join_lookup
from loglantern.sources.keyed_table import KeyedTable

_UPLOAD_SCHEMA = "file_path string, upload_id bigint, uploaded_at timestamp_ntz"


class UploadRegistry:
    """Track the latest upload for each path by `uploaded_at`, breaking ties by highest id."""

    def __init__(self, spark: SparkSession, path: str):
        self.holders = KeyedTable(spark, path, _UPLOAD_SCHEMA, ("file_path",))

    def admit(
        self, version: int, uploads: DataFrame, lines: DataFrame
    ) -> tuple[DataFrame, DataFrame] | None:
        """Upsert the uploads that become the latest for their path; return them and their lines, if there are any.

        The lines are joined with their upload's columns, and only the id range spanned by these
        uploads is scanned.
        """
        candidates = uploads.withColumn("held", F.lit(False)).unionByName(
            self.holders.read(version).withColumn("held", F.lit(True))
        )
        latest = candidates.groupBy("file_path").agg(
            F.max(F.struct("uploaded_at", "upload_id", "held")).alias("best")
        )
        new_uploads = self.holders.upsert(
            version, latest.select("file_path", "best.*").filter(~F.col("held"))
        )
        min_id, max_id = new_uploads.agg(F.min("upload_id"), F.max("upload_id")).first()
        if min_id is None:
            return None
        lines_in_range = lines.filter(F.col("upload_id").between(min_id, max_id))
        return new_uploads, join_lookup(
            lines_in_range, new_uploads, ["upload_id"], salt_from="line_id"
        )


def iter_upload_snapshots(
    uploads: DataFrame, num_snapshots: int
) -> Iterator[DataFrame]:
    """Yield snapshots of the upload table at evenly spaced times for an incremental backfill."""
    start, end = uploads.agg(F.min("uploaded_at"), F.max("uploaded_at")).first()
    if start is not None:
        for i in range(1, num_snapshots):
            yield uploads.filter(
                F.col("uploaded_at")
                <= time_literal(start + (end - start) * i / num_snapshots)
            )
        yield uploads


class LineStore:
    """Store the lines of the latest upload for each path.

    A run writes only the new files' lines and a delete marker for each of their paths. It commits
    by writing its version of the lines table last. An uncommitted run is invisible to readers and
    is replaced by the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.register = UploadRegistry(spark, f"{path}/uploads")
        schema = f"line_id bigint, {_UPLOAD_SCHEMA}, line_no bigint, line string"
        self.lines = KeyedTable(
            spark, f"{path}/lines", schema, ("file_path",), row_id="line_id"
        )

    def apply(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Merge uploads into the store, ignoring those already applied or superseded."""
        version = self.lines.next_version()
        if changes := self.register.admit(version, uploads, lines):
            new_uploads, new_lines = changes
            self.lines.upsert(version, new_lines.distinct(), delete=new_uploads)

    def read(self) -> DataFrame:
        """Read the stored lines as of the last committed run."""
        return self.lines.read()
