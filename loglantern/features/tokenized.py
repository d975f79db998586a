"""Read a corpus's tokens inside Spark tasks, from either raw text or previously materialized tokens.

Rendering records as text and tokenizing them is the most expensive step of training, which needs the
terms twice: to select a vocabulary and to compute term weights. Tokens are therefore materialized
as integer codes between the two passes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.features.term_matrix import Tokens, tokenize_texts
from loglantern.plans.scratch import scratch_folder
from loglantern.plans.sizing import estimate_bytes
from loglantern.plans.spooling import spooled

_PACKED = "packed_tokens"
# Each row is an already compressed batch. Keep row groups small, since readers load a whole one into memory.
_WIDE_ROW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_LEAST_TASK_BYTES = 2 << 20
_MOST_TASK_BYTES = 128 << 20


class TokenizedBatch(NamedTuple):
    """A batch of tokenized texts from one corpus part, each with a numeric value such as its label."""

    part: int
    numbers: np.ndarray
    tokens: Tokens


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], stop_words: Sequence[str]
) -> Iterator[TokenizedBatch]:
    for batch in batches:
        parts = batch["part"].unique().to_pylist()
        for part in parts:
            part_batch = (
                batch.filter(pc.equal(batch["part"], part)) if len(parts) > 1 else batch
            )
            yield TokenizedBatch(
                part,
                part_batch["number"].to_numpy(),
                tokenize_texts(part_batch["text"], stop_words),
            )


def _serialize_batches(groups: Iterator[TokenizedBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for part, numbers, tokens in groups:
        list_arrays = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in (numbers, *tokens)
        ]
        row = pa.record_batch(list_arrays, ["numbers", *Tokens._fields])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
            writer.write_batch(row)
        yield pa.record_batch({"part": [part], _PACKED: [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for part, payload in zip(batch["part"].to_pylist(), batch[_PACKED]):
            row = pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()
            numbers, words, sizes, codes = (column.values for column in row.columns)
            yield TokenizedBatch(
                part,
                numbers.to_numpy(),
                Tokens(words, sizes.to_numpy(), codes.to_numpy()),
            )


def map_tokens(
    corpus: DataFrame,
    stop_words: Sequence[str],
    func: Callable[[Iterator[TokenizedBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    part: Column | None = None,
    number: Column | None = None,
) -> DataFrame:
    """Apply `func` to the tokenized batches of each partition.

    A corpus produced by `tokenized` reuses its stored tokens and supplies its labels as `numbers`.
    """
    part = F.lit(0 if part is None else part).cast("bigint").alias("part")
    if _PACKED in corpus.columns:
        return corpus.select(part, _PACKED).mapInArrow(
            spooled(lambda batches: func(_deserialize_batches(batches))), schema
        )
    text_df = corpus.select(
        part, "text", F.lit(0 if number is None else number).alias("number")
    )
    return text_df.mapInArrow(
        spooled(lambda batches: func(_tokenize_batches(batches, stop_words))), schema
    )


@contextmanager
def tokenized(
    corpus: DataFrame, stop_words: Sequence[str], part: Column | None = None
) -> Iterator[DataFrame]:
    """Tokenize a DataFrame of `text` and `label`, yielding a DataFrame of serialized batches keyed by `part`.

    The batches are materialized in scratch space for the duration of the `with` block. This makes
    them deterministic across task retries, and therefore safe to repartition.
    """
    spark = corpus.sparkSession
    serialized_df = map_tokens(
        corpus,
        stop_words,
        _serialize_batches,
        f"part bigint, {_PACKED} binary",
        part,
        F.col("label"),
    )
    serialized_df = serialized_df.withColumn("place", F.monotonically_increasing_id())
    with scratch_folder(spark, "tokens") as scratch_dir:
        serialized_df.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(
            f"{scratch_dir}/rows"
        )
        yield _align_partitions_to_cores(
            spark.read.schema(serialized_df.schema).parquet(f"{scratch_dir}/rows")
        )


def _align_partitions_to_cores(df: DataFrame) -> DataFrame:
    """Repartition to a multiple of the core count to balance the load, unless the input is small.

    With one more task than there are cores, each pass would take twice as long.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = estimate_bytes(df) / num_cores
    if bytes_per_core < _LEAST_TASK_BYTES:
        return df
    return df.repartition(
        num_cores * math.ceil(bytes_per_core / _MOST_TASK_BYTES)
    ).sortWithinPartitions("place")
