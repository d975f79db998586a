"""Daily request counts, updated incrementally for new and replaced files without rereading old ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.measures import record_count, sums, suspicious_count
from loglantern.functions.times import parse_time
from loglantern.ingest.lines import parse_line_fields
from loglantern.ingest.uploads import UploadRegistry
from loglantern.plans.barriers import with_column_once
from loglantern.plans.sizing import broadcast_if_small
from loglantern.sources.keyed_table import KeyedTable

_GROUP_KEYS = ("log_date", "status_code")
_COUNT_COLUMNS = ("records", "suspicious")
_COUNT_SCHEMA = "log_date date, status_code string, records bigint, suspicious bigint"


def count_records_per_file(lines: DataFrame) -> DataFrame:
    """Count total and suspicious records per file, date and status after deduplicating lines."""
    # A record whose label has the wrong type is still counted, but not as suspicious.
    unlabelled = parse_line_fields("logged_at", "status_code").withField(
        "label", F.lit(None).cast("int")
    )
    record = F.coalesce(
        parse_line_fields("logged_at", "status_code", "label"), unlabelled
    )
    return (
        with_column_once(lines, "record", record)
        .filter(F.col("record").isNotNull())
        .select(
            "line_id",
            "file_path",
            parse_time(F.col("record.timestamp")).cast("date").alias("log_date"),
            "record.status_code",
            "record.label",
        )
        .distinct()
        .groupBy("file_path", *_GROUP_KEYS)
        .agg(record_count(), suspicious_count())
    )


class DailyCounts:
    """Counts per date and status over each path's current upload.

    A ledger stores each file's contribution, so a replaced file's counts can be retracted without
    rereading its lines. A run commits when its version of the totals is written, which happens last;
    a run interrupted before then is retried from the same starting state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.register = UploadRegistry(spark, f"{path}/uploads")
        self.ledger = KeyedTable(
            spark,
            f"{path}/ledger",
            f"file_path string, {_COUNT_SCHEMA}",
            ("file_path",),
        )
        self.totals = KeyedTable(spark, f"{path}/totals", _COUNT_SCHEMA, _GROUP_KEYS)

    def apply(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Add counts for new uploads and retract the counts of the files they replace."""
        version = self.totals.next_version()
        if not (accepted := self.register.admit(version, uploads, lines)):
            return
        new_uploads, new_lines = accepted
        additions = self.ledger.upsert(
            version, count_records_per_file(new_lines), delete=new_uploads
        )
        replaced = self.ledger.read(version).join(
            broadcast_if_small(new_uploads), "file_path", "left_semi"
        )
        retractions = replaced.withColumns(
            {name: -F.col(name) for name in _COUNT_COLUMNS}
        )
        deltas = additions.unionByName(retractions).select(
            *_GROUP_KEYS, *_COUNT_COLUMNS, F.lit(True).alias("changed")
        )
        changed_groups = (
            deltas.unionByName(
                self.totals.read(version).withColumn("changed", F.lit(False))
            )
            .groupBy(*_GROUP_KEYS)
            .agg(*sums(*_COUNT_COLUMNS), F.max("changed").alias("changed"))
            .filter("changed")
        )
        is_empty = F.col("records") == 0
        self.totals.upsert(
            version,
            changed_groups.filter(~is_empty),
            delete=changed_groups.filter(is_empty),
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last committed run."""
        return self.totals.read()
