"""Daily dashboard counts, stored in a date-partitioned history table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglantern.functions.measures import record_count
from loglantern.functions.times import log_date
from loglantern.plans.scratch import materialized
from loglantern.reports.dashboard import (
    TOP_LIST_SECTIONS,
    explode_sections,
    truncate_top_lists,
)
from loglantern.reports.panels import order_by_count_desc
from loglantern.schema import RECORD_TYPES
from loglantern.sources import files
from loglantern.sources.tables import replace_output

DAILY_SECTIONS = (
    "total",
    "errors",
    "method",
    "device",
    "browser",
    "suspicious_pattern",
    *TOP_LIST_SECTIONS,
)


def daily_report(logs: DataFrame) -> DataFrame:
    """Compute totals, errors, distributions and top lists per date, with each item's rank in `place`."""
    counts = (
        explode_sections(logs, DAILY_SECTIONS, log_date())
        .groupBy("log_date", "section", "item")
        .agg(record_count())
    )
    rank_window = Window.partitionBy("log_date", "section").orderBy(
        *order_by_count_desc("item")
    )
    truncated_counts = truncate_top_lists(counts, per=["log_date"]).repartition(
        "log_date"
    )
    return truncated_counts.withColumn("place", F.row_number().over(rank_window))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored reports for all dates."""
    history = spark.read.schema(
        "section string, item string, records bigint, place int, log_date date"
    ).parquet(path)
    return history.select("log_date", "section", "item", "records", "place")


def update_history(logs: DataFrame, path: str, dates: Sequence[date] = ()) -> DataFrame:
    """Write the reports for `dates` (by default, every date in the logs) and return the full history.

    The history is partitioned by date, and only the reported dates are overwritten. If a requested date
    has no requests, its existing partition is emptied. Columns missing from the logs are treated as null.
    """
    spark = logs.sparkSession
    logs = logs.withColumns(
        {
            name: F.lit(None).cast(RECORD_TYPES[name])
            for name in RECORD_TYPES.keys() - logs.columns
        }
    )
    if dates:
        logs = logs.filter(
            (F.col("log_date") if "log_date" in logs.columns else log_date()).isin(
                *dates
            )
        )
    with materialized(daily_report(logs), "daily-report") as report:
        report.write.partitionBy("log_date").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(path, "overwrite")
        written_dates = (
            {row.log_date for row in report.select("log_date").distinct().collect()}
            if dates
            else set()
        )
        for partition_path in (
            f"{path}/log_date={day}" for day in set(dates) - written_dates
        ):
            if files.exists(spark, partition_path):
                replace_output(report.drop("log_date").limit(0), partition_path)
    return read_history(spark, path)
