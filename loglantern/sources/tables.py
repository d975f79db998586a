"""Read and write the service's Parquet tables, which share one data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglantern.errors import InputError
from loglantern.schema import TABLE_SCHEMAS
from loglantern.sources import files

MAX_BYTES_PER_BATCH = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a file or folder named `<name>.parquet`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed log table."""
    return read_table(spark, data_dir, "request_logs")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with a bounded micro-batch size."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = files.escape_glob(path).removesuffix("parquet") + "{parquet}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name]).options(**rate_limit).parquet(path)
    )


def read_output(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if none exists yet."""
    return spark.read.schema(schema).parquet(
        *[folder] if files.exists(spark, folder) else []
    )


def replace_output(
    df: DataFrame, folder: str, optional: Iterable[str] = ()
) -> DataFrame:
    """Overwrite a job's Parquet output with `df` and read it back.

    An existing table is overwritten only if it has the same columns, ignoring those in `optional`.
    """
    spark = df.sparkSession
    files.check_safe_to_overwrite(spark, folder, "parquet")
    if files.exists(spark, folder) and files.is_parquet(spark, folder):
        if (set(spark.read.parquet(folder).columns) ^ set(df.columns)) - set(optional):
            raise InputError(
                f"Will not replace {folder}: it holds another kind of table."
            )
    df.write.mode("overwrite").parquet(folder)
    return read_output(spark, folder, df.schema)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
