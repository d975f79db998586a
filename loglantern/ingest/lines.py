"""Load raw lines into the typed log table and quarantine those that fail validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.functions.json_text import is_blank, parse_object
from loglantern.functions.times import log_date, parse_time
from loglantern.plans.barriers import with_column_once
from loglantern.plans.sizing import ensure_parallelism
from loglantern.schema import (
    RECORD_FIELDS,
    RECORD_TYPES,
    TABLE_SCHEMAS,
    to_ddl,
    json_key,
)
from loglantern.sources import files
from loglantern.sources.tables import read_output

LOADED = "loaded"

# Each file of the typed table holds one date's records from a range of about a million line ids.
_FILE_ID_BITS = 20

_ORIGIN_TYPES = {"line_id": "bigint", "upload_id": "bigint"}
_LOADED_TYPES = _ORIGIN_TYPES | RECORD_TYPES
_QUARANTINE_TYPES = _ORIGIN_TYPES | {
    "line_no": "bigint",
    "line": "string",
    "verdict": "string",
}
CHECKED_SCHEMA = to_ddl(_LOADED_TYPES | _QUARANTINE_TYPES)


def _json_schema(fields: Sequence[str]) -> str:
    """Build the JSON schema for log fields. Integers stay numeric; all others, including timestamps, are strings."""
    types = {
        json_key(name): RECORD_TYPES[name].replace("timestamp_ntz", "string")
        for name in fields
    }
    return f"struct<{to_ddl(types)}>"


def parse_line_fields(*fields: str) -> Column:
    """Parse fields of `line` into a struct named by JSON key; null unless it is one object matching their types."""
    return parse_object(F.col("line"), _json_schema(fields))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a `verdict` to each non-blank line, plus the typed record fields if it is `loaded`.

    The other verdicts, in order of precedence, are `not_json`, `bad_timestamp` and `bad_number`. Valid
    lines are parsed once; only failed lines are reparsed with a lenient schema to classify the error.
    """
    typed, lenient = F.col("_typed"), F.col("_loose")
    parsed = with_column_once(
        lines.filter(~is_blank(F.col("line"))),
        "_typed",
        parse_line_fields(*RECORD_FIELDS),
    )
    parsed = with_column_once(
        parsed, "_loose", F.when(typed.isNull(), parse_line_fields("logged_at"))
    )
    raw_timestamp = F.coalesce(typed["timestamp"], lenient["timestamp"])
    verdict = (
        F.when(typed.isNull() & lenient.isNull(), "not_json")
        .when(raw_timestamp.isNotNull() & F.col("_time").isNull(), "bad_timestamp")
        .when(typed.isNull(), "bad_number")
        .otherwise(LOADED)
    )
    values = {name: typed[json_key(name)] for name in RECORD_FIELDS} | {
        "logged_at": F.col("_time")
    }
    return (
        parsed.withColumn("_time", parse_time(raw_timestamp))
        .withColumn("verdict", verdict)
        .select(
            *lines.columns,
            "verdict",
            *[
                F.when(F.col("verdict") == LOADED, value).alias(name)
                for name, value in values.items()
            ],
        )
    )


def drop_redundant_raw_text(validated: DataFrame) -> DataFrame:
    """Null out the raw text of loaded lines, keeping it only for lines that failed validation."""
    return validated.withColumn(
        "line", F.when(F.col("verdict") != LOADED, F.col("line"))
    )


def loaded_records(validated: DataFrame) -> DataFrame:
    """Return the typed records of the lines that passed validation."""
    return validated.filter(F.col("verdict") == LOADED).select(*_LOADED_TYPES)


def deduplicate_dated_records(validated: DataFrame) -> DataFrame:
    """Return distinct typed records with `log_date`. One shuffle both deduplicates and groups rows by output file."""
    records = loaded_records(validated).select(
        "*", log_date(), F.shiftright("line_id", _FILE_ID_BITS).alias("_stretch")
    )
    return records.repartition("log_date", "_stretch").distinct().drop("_stretch")


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and verdict."""
    return validated.filter(F.col("verdict") != LOADED).select(*_QUARANTINE_TYPES)


def read_stored_lines(
    spark: SparkSession, table_path: str, quarantine_path: str
) -> DataFrame:
    """Read all stored lines with their verdicts; quarantined lines have null record fields."""
    loaded = read_output(spark, table_path, to_ddl(_LOADED_TYPES)).withColumn(
        "verdict", F.lit(LOADED)
    )
    combined = loaded.unionByName(
        read_output(spark, quarantine_path, to_ddl(_QUARANTINE_TYPES)),
        allowMissingColumns=True,
    )
    return combined.select("line_id", "upload_id", "verdict", *RECORD_FIELDS)


def ingest_lines(
    spark: SparkSession, source_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Append lines from a Parquet source to the typed and quarantine tables, and return all stored lines.

    Lines already in either table are skipped, so reruns are idempotent even after a partial failure,
    and a later source may overlap an earlier one. The typed table is partitioned by date.
    """
    if not files.is_parquet(spark, source_path):
        raise InputError(f"{source_path} is not a Parquet table of numbered lines.")
    lines = ensure_parallelism(
        spark.read.schema(TABLE_SCHEMAS["log_lines"]).parquet(source_path)
    )
    if files.exists(spark, table_path) or files.exists(spark, quarantine_path):
        id_range = lines.agg(F.min("line_id"), F.max("line_id")).first()
        existing = read_stored_lines(spark, table_path, quarantine_path).filter(
            F.col("line_id").between(*map(F.lit, id_range))
        )
        lines = lines.join(existing, "line_id", "left_anti")
    validated = validate_lines(lines)
    deduplicate_dated_records(validated).write.partitionBy("log_date").mode(
        "append"
    ).parquet(table_path)
    quarantined_lines(validated).distinct().write.mode("append").parquet(
        quarantine_path
    )
    return read_stored_lines(spark, table_path, quarantine_path)
