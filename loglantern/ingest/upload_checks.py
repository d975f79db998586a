"""Strict validation and late-arrival reports for uploaded files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.json_text import is_blank, is_object
from loglantern.functions.measures import record_count
from loglantern.functions.times import parse_time
from loglantern.ingest.lines import parse_line_fields
from loglantern.operators.skew import join_lookup
from loglantern.plans.barriers import with_column_once


def check_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's blank, valid and malformed line counts, first malformed line and verdict.

    Lines are validated before deduplication, so only ids and two flags are shuffled.
    """
    blank = F.col("blank")
    is_record = F.col("is_record")
    is_malformed = ~blank & ~is_record
    line_counts = (
        lines.select(
            "line_id",
            "upload_id",
            "line_no",
            is_blank(F.col("line")).alias("blank"),
            is_object(F.col("line")).alias("is_record"),
        )
        .distinct()
        .groupBy("upload_id")
        .agg(
            F.count_if(blank).alias("blank_lines"),
            F.count_if(is_record).alias("records"),
            F.count_if(is_malformed).alias("bad_lines"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
        )
    )
    verdict = (
        F.when(F.col("bad_lines") > 0, "rejected")
        .when(F.col("records") == 0, "empty")
        .otherwise("accepted")
    )
    return (
        uploads.select("upload_id", "file_path")
        .join(line_counts, "upload_id", "left")
        .fillna(0, ["blank_lines", "records", "bad_lines"])
        .withColumn("verdict", verdict)
    )


def compute_upload_lateness(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count records by log date and arrival delay in days, with each date's cumulative share.

    A line repeated in later uploads of the same path counts once, at its earliest arrival. Lines are
    matched by SHA-256 digest to avoid shuffling their text.
    """
    dated_lines = with_column_once(
        lines, "written", parse_line_fields("logged_at")["timestamp"]
    ).select(
        "line_id",
        "upload_id",
        F.unhex(F.sha2("line", 256)).alias("digest"),
        parse_time(F.col("written")).cast("date").alias("log_date"),
    )
    date_window = Window.partitionBy("log_date")
    return (
        join_lookup(
            dated_lines, uploads, ["upload_id"], salt_from="line_id", counted=lines
        )
        .filter(F.col("log_date").isNotNull())
        .groupBy("file_path", "digest", "log_date")
        .agg(F.min("uploaded_at").cast("date").alias("arrived_on"))
        .groupBy("log_date", F.datediff("arrived_on", "log_date").alias("days_late"))
        .agg(record_count())
        .withColumn(
            "complete_share",
            F.sum("records").over(date_window.orderBy("days_late"))
            / F.sum("records").over(date_window),
        )
    )
