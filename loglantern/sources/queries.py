"""Source and sink jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.plans.scratch import new_scratch_path
from loglantern.sources import json_lines
from loglantern.sources.tables import request_logs, table_path


def publish_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log table as JSON Lines and read it back with the schema enforced."""
    return json_lines.publish_logs(
        spark,
        table_path(data_dir, "request_logs"),
        new_scratch_path(spark, "published"),
    )


def write_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log table as JSON Lines and return the raw output lines."""
    folder = new_scratch_path(spark, "written-logs")
    json_lines.write_logs(request_logs(spark, data_dir), folder)
    return json_lines.read_lines(spark, folder)
