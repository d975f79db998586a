"""Read and write logs as JSON Lines: one object per request, with null fields omitted."""

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.functions.json_text import is_blank, is_object, parse_object
from loglantern.functions.times import parse_time
from loglantern.operators.sampling import with_content_id
from loglantern.plans.barriers import with_column_once
from loglantern.plans.scratch import new_scratch_path, write_with_metrics
from loglantern.schema import (
    LOG_TYPES,
    RECORD_FIELDS,
    TIMESTAMP_FORMAT,
    to_ddl,
    json_key,
)
from loglantern.sources import files


def write_logs(logs: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write logs to a folder as JSON Lines, overwriting previous output by default."""
    if mode == "overwrite":
        files.check_safe_to_overwrite(logs.sparkSession, folder, "json")
    records = logs.select(
        *[
            F.col(name).alias(json_key(name))
            for name in LOG_TYPES
            if name in logs.columns
        ]
    )
    records.write.mode(mode).options(
        timestampNTZFormat=TIMESTAMP_FORMAT, ignoreNullFields=True
    ).json(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files recursively into a single `line` column."""
    return spark.read.text(folder, recursiveFileLookup=True).toDF("line")


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines, enforcing the declared schema.

    Blank lines are skipped. Any other line that is not a single JSON object matching the schema
    fails the query when evaluated, with an error that includes the file name and the line.
    """
    line = F.col("line")
    schema_ddl = to_ddl(
        {json_key(name): data_type for name, data_type in LOG_TYPES.items()}
    )
    error_message = F.format_string(
        "Bad JSON record in %s: %s", F.input_file_name(), line
    )
    record = F.coalesce(
        parse_object(line, f"struct<{schema_ddl}>"), F.raise_error(error_message)
    )
    records = with_column_once(
        read_lines(spark, folder).filter(~is_blank(line)), "record", record
    )
    return records.select(
        *[F.col("record")[json_key(name)].alias(name) for name in LOG_TYPES]
    )


def read_logs_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines in permissive mode with an inferred schema, using JSON keys as column names.

    Schema inference costs an extra pass. Malformed lines are kept, with their raw text in
    `_corrupt_record`. Keys that differ only in case need `spark.sql.caseSensitive`; for files too
    dirty for Spark's own inference, see `ingest.discovery`.
    """
    if not files.exists(spark, folder):
        raise InputError(f"Cannot read {folder}: it does not exist.")
    try:
        logs = spark.read.json(folder)
    except AnalysisException as error:
        raise InputError(
            f"Cannot infer the fields of {folder}: {error.getMessage()}"
        ) from error
    if logs.columns == ["_corrupt_record"]:
        # Spark disallows JSON queries that reference only the corrupt record column.
        line = F.col("line")
        corrupt_record = F.when(~is_object(line), line).alias("_corrupt_record")
        return read_lines(spark, folder).filter(~is_blank(line)).select(corrupt_record)
    return logs


def cast_to_log_schema(inferred_df: DataFrame) -> DataFrame:
    """Select, rename and cast inferred fields to the log schema. Values that cannot be cast become null."""

    def cast_field(name: str) -> Column:
        text = F.col(json_key(name)).cast("string")
        return (
            parse_time(text) if name == "logged_at" else text.try_cast(LOG_TYPES[name])
        ).alias(name)

    return inferred_df.select(
        *[
            cast_field(name)
            for name in LOG_TYPES
            if json_key(name) in inferred_df.columns
        ]
    )


def publish_logs(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Publish logs to a JSON Lines folder, overwriting previous output, and read them back."""
    write_logs(open_logs(spark, source), folder)
    return read_logs(spark, folder)


def open_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw lines from JSON Lines files or from a Parquet table with a `line` column."""
    return (
        spark.read.parquet(source)
        if files.is_parquet(spark, source)
        else read_lines(spark, source)
    )


def open_logs(spark: SparkSession, source: str) -> DataFrame:
    """Read typed logs with a `log_id` from a Parquet table or JSON Lines files.

    JSON is parsed once with the schema enforced and materialized to a scratch table; all-null fields are
    dropped. A missing `log_id` is derived from the record's content, independent of row order and file layout.
    """
    logs = spark.read.parquet(source) if files.is_parquet(spark, source) else None
    if logs is not None and "log_id" in logs.columns:
        return logs
    try:
        return _materialize_with_log_ids(
            read_logs(spark, source) if logs is None else logs
        )
    except PySparkException as error:
        if error.getCondition() == "USER_RAISED_EXCEPTION":
            raise InputError(error.getMessageParameters()["errorMessage"]) from error
        raise


def _materialize_with_log_ids(logs: DataFrame) -> DataFrame:
    fields = [name for name in RECORD_FIELDS if name in logs.columns]
    existing_id = (
        F.col("log_id") if "log_id" in logs.columns else F.lit(None).cast("bigint")
    )
    staged_df, non_null_counts = write_with_metrics(
        with_content_id(logs.select(existing_id.alias("log_id"), *fields)),
        new_scratch_path(logs.sparkSession, "logs"),
        **{name: F.count(name) for name in fields},
    )
    return staged_df.select(
        F.coalesce("log_id", "content_id").alias("log_id"),
        *filter(non_null_counts.get, fields),
    )
