"""Deterministic sampling and train/test splits.

Each row's key is hashed with the seed, and the rows with the lowest hashes are selected. The
selection is therefore stable across retries and independent of row order and file layout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.plans.scratch import materialize
from loglantern.plans.sizing import broadcast_if_small, estimate_bytes

DEFAULT_SEED = 42
TEST_FRACTION = 0.2

_MIN_HASH = -(1 << 63)
_HASH_SPACE_SIZE = 1 << 64
_MAX_BUCKET_BITS = 16
COPIES_PER_STRETCH = 100_000


def with_content_id(df: DataFrame) -> DataFrame:
    """Add `content_id`, a negative hash of the row and its index among its duplicates, as a sampling key.

    Duplicates are counted and then exploded in chunks, which spreads heavily duplicated rows across tasks.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    num_copies = F.col("_copies")
    chunks = row_counts.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(COPIES_PER_STRETCH))),
    )
    chunks = chunks.repartition(*chunks.columns)
    copy_indices = F.sequence(
        "_first", F.least(num_copies, F.col("_first") + COPIES_PER_STRETCH) - 1
    )
    content_id = F.xxhash64(F.to_json(F.struct(*df.columns)), "_copy").bitwiseOR(
        _MIN_HASH
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).select(
        *df.columns, content_id.alias("content_id")
    )


def _hash_key(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def sample_rows(
    df: DataFrame,
    size: int,
    total_rows: int,
    seed: int = DEFAULT_SEED,
    key: str = "log_id",
) -> DataFrame:
    """Return a uniform sample of `min(size, total_rows)` rows, where `total_rows` is the row count of `df`.

    High hashes are filtered out at the scan, so the final top-k sees a few thousand rows in total
    rather than `size` rows per task. The probability that too few rows remain is below 1e-80.
    """
    num_candidates = 2 * size + 200
    if num_candidates < total_rows:
        df = df.filter(
            _hash_key(key, seed)
            < _MIN_HASH + _HASH_SPACE_SIZE * num_candidates // total_rows
        )
    return df.orderBy(_hash_key(key, seed), key).limit(size)


def with_held_out(
    df: DataFrame,
    stratum: str,
    fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "log_id",
) -> DataFrame:
    """Add `held_out`, true for exactly `fraction` of each stratum's rows, rounded to a whole number.

    This avoids sorting whole strata or shuffling the input. A histogram of hashes identifies which of
    up to 65,536 buckets contains a stratum's last selected row. Ranking only that bucket gives the
    cutoff, which each row is then compared with map-side.
    """
    key_hash = _hash_key(key, seed)
    sort_key = F.struct(key_hash.alias("lot"), F.col(key).alias("key"))
    bucket_bits = min(_MAX_BUCKET_BITS, 2 + estimate_bytes(df).bit_length() // 3)
    bucket = F.shiftright(key_hash, 64 - bucket_bits)
    same_stratum = F.col(stratum).eqNullSafe(F.col("_stratum"))
    stratum_window = Window.partitionBy("_stratum")

    target_rows = F.round(F.sum("_rows").over(stratum_window) * fraction).cast("bigint")
    preceding_rows = F.sum("_rows").over(stratum_window.orderBy("_bucket")) - F.col(
        "_rows"
    )
    cutoff_buckets = (
        df.groupBy(F.col(stratum).alias("_stratum"), bucket.alias("_bucket"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_wanted", target_rows - preceding_rows)
        .filter(F.col("_wanted").between(1, F.col("_rows")))
    )
    cutoff_buckets = broadcast_if_small(materialize(cutoff_buckets, "split-buckets"))
    cutoffs = (
        df.join(cutoff_buckets, same_stratum & (bucket == F.col("_bucket")))
        .select("_stratum", "_wanted", sort_key.alias("_cut_off"))
        .withColumn("_place", F.row_number().over(stratum_window.orderBy("_cut_off")))
        .filter(F.col("_place") == F.col("_wanted"))
        .select("_stratum", "_cut_off")
    )
    cutoffs = broadcast_if_small(materialize(cutoffs, "split-cut-offs"))
    held_out = F.coalesce(sort_key <= F.col("_cut_off"), F.lit(False))
    return df.join(cutoffs, same_stratum, "left").select(
        *df.columns, held_out.alias("held_out")
    )
