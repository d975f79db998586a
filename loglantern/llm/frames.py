"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.operators.graph import connected_components
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import materialize

Batches = Iterator[pa.RecordBatch]

DOCUMENT_KEY = ["id_key", "text_key"]

_VALUES_PER_CHUNK = 512


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 sequences by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key() -> list[Column]:
    """Return a non-null composite join key made of the hashes of `doc_id` and `text`."""
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")]


def join_on_document_key(docs_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df` on the document key, packing the document columns into a `row` struct to avoid name collisions."""
    keyed_df = docs_df.select(F.struct("*").alias("row"), *document_key())
    return join_lookup(keyed_df, lookup_df, DOCUMENT_KEY, salt_from="row", how="left")


def unpack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns and add `extra_columns`, replacing any with the same name."""
    columns = {
        name.lower(): F.col("row").getField(name).alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | {name: column.alias(name) for name, column in extra_columns.items()}
        ).values()
    )


def lowest_reachable(edges_df: DataFrame) -> DataFrame:
    """Return `(node, component_id)` for the nodes of edges `(a, b)`, labeling each connected component by its lowest node."""
    components_df = connected_components(edges_df)
    component_ids_df = components_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labeled_df = join_lookup(
        components_df, component_ids_df, ["component"], salt_from="node"
    )
    return materialize(labeled_df.select("node", "component_id"), "groups")


def filter_most_frequent(
    counts_df: DataFrame, max_count: int, max_rows: int
) -> pa.Table:
    """Collect the rows whose `count` meets the lowest power-of-two threshold that keeps at most `max_rows` rows.

    `max_count` must be an upper bound on `count`.
    """
    thresholds = [1 << power for power in range(max_count.bit_length() + 1)]
    row_counts = counts_df.agg(
        *[F.count_if(F.col("count") >= threshold) for threshold in thresholds]
    ).first()
    return counts_df.filter(
        F.col("count")
        >= next(
            threshold
            for threshold, num_rows in zip(thresholds, row_counts)
            if num_rows <= max_rows
        )
    ).toArrow()


def sum_partition_vectors(
    df: DataFrame,
    compute_vectors: Callable[[Batches], Iterable[np.ndarray]],
    vector_size: int,
) -> np.ndarray:
    """Sum the vectors that `compute_vectors` yields across all partitions of a DataFrame.

    Each task computes a partial sum. The partial sums are shuffled by chunk and merged, so the driver
    collects a single vector regardless of the number of tasks.
    """
    num_chunks = -(-vector_size // _VALUES_PER_CHUNK)

    def to_record_batch(total: np.ndarray) -> pa.RecordBatch:
        nonzero_chunks = np.flatnonzero(total.any(axis=1))
        return pa.record_batch(
            {
                "chunk": nonzero_chunks,
                "values": pa.array(
                    [total[i].tobytes() for i in nonzero_chunks], pa.binary()
                ),
            }
        )

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((num_chunks, _VALUES_PER_CHUNK))
        for batch in batches:
            for chunk, values in zip(
                batch["chunk"].to_pylist(), batch["values"].to_pylist()
            ):
                total[chunk] += np.frombuffer(values)
        return total

    def compute_partial_sum(batches: Batches) -> Batches:
        total = np.zeros(num_chunks * _VALUES_PER_CHUNK)
        for vector in compute_vectors(batches):
            total[:vector_size] += vector
        yield to_record_batch(total.reshape(num_chunks, -1))

    def merge_partial_sums(batches: Batches) -> Batches:
        yield to_record_batch(sum_chunks(batches))

    schema = "chunk long, values binary"
    sums_df = (
        df.mapInArrow(compute_partial_sum, schema)
        .repartition("chunk")
        .mapInArrow(merge_partial_sums, schema)
    )
    return sum_chunks(sums_df.toArrow().to_batches()).ravel()[:vector_size]
