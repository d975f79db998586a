"""Read the Parquet tables of a corpus from a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.errors import InputError
from loglantern.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table and validate that it has the required columns. Extra columns are allowed.

    Also sets a byte limit on Arrow batches if the session has none: Spark's default batch of 10,000 rows
    is tens of megabytes of documents, and each task holds several copies in memory.
    """
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    )
    df = spark.read.parquet(table_path(data_dir, table_name))
    if missing_columns := [
        column for column in COLUMNS[table_name] if column not in df.columns
    ]:
        raise InputError(
            f"The table {table_name} in {data_dir} lacks {', '.join(missing_columns)}."
        )
    return df
