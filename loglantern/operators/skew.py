"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.plans.sizing import is_broadcastable

HOT_KEY_ROWS = 50_000

# Keys ranked beyond this limit hold too small a fraction of the rows to cause stragglers.
_MAX_HOT_KEYS = 10_000


def hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the keys with more than `hot_rows` rows, or None if there are none.

    `_pieces` is the number of salt buckets of that size each key needs. The result is bounded in size,
    so it carries a broadcast hint.
    """
    hot_keys_df = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / hot_rows).alias("_pieces"))
        .filter(F.col("_pieces") > 1)
        .orderBy(F.desc("_pieces"))
        .limit(_MAX_HOT_KEYS)
    )
    table = hot_keys_df.toArrow()
    return (
        F.broadcast(rows.sparkSession.createDataFrame(table, hot_keys_df.schema))
        if table.num_rows
        else None
    )


def salted(
    rows: DataFrame,
    hot_keys_df: DataFrame,
    keys: Sequence[str],
    salt_from: str | None = None,
) -> DataFrame:
    """Add `_salt` by hashing `salt_from` or, if omitted, by replicating each row to all of its key's salt buckets."""
    hot_keys_df = hot_keys_df.select(
        *[F.col(key).alias(f"_hot_{key}") for key in keys], "_pieces"
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    num_salts = F.coalesce("_pieces", F.lit(1))
    salt = (
        F.pmod(F.xxhash64(salt_from), num_salts)
        if salt_from
        else F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return rows.join(hot_keys_df, join_condition, "left").select(
        *rows.columns, salt.alias("_salt")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_from: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to a lookup table that may grow with the data.

    A small lookup is broadcast. Otherwise, each hot key's rows are salted by the hash of `salt_from`,
    a column that varies within the key, and only the hot keys' lookup rows are replicated to every salt
    bucket. Hot keys are detected in `rows`, or in `counted` if supplied as a cheaper alternative.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot_df = hot_keys(rows if counted is None else counted, keys, HOT_KEY_ROWS)
    if hot_df is None:
        return rows.join(lookup, list(keys), how)
    return (
        salted(rows, hot_df, keys, salt_from)
        .join(salted(lookup, hot_df, keys), [*keys, "_salt"], how)
        .drop("_salt")
    )
