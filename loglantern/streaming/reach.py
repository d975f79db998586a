"""Helpers for pruning stored rows to those that a micro-batch can affect."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.operators.skew import join_lookup


def get_dates_in_range(
    batch_df: DataFrame, start_col: str, end_col: str, margin: timedelta
) -> list[date]:
    """Return the distinct dates within `margin` of any batch row's time range.

    Dates are computed per row, so a late row does not add the dates between it and the rest of the batch.
    """
    dates = F.sequence(
        (F.col(start_col) - F.lit(margin)).cast("date"),
        (F.col(end_col) + F.lit(margin)).cast("date"),
    )
    days_df = batch_df.select(F.explode(dates).alias("day")).filter(
        F.year("day").between(date.min.year, date.max.year)
    )
    return [row.day for row in days_df.distinct().collect()]


def filter_to_key_time_range(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    margin: timedelta,
) -> DataFrame:
    """Return the stored rows that overlap the batch's time range for their key, padded by `margin`."""
    lower_bound = F.min(start_col) - F.lit(margin)
    upper_bound = F.max(end_col) + F.lit(margin)
    bounds_df = batch_df.groupBy(key_col).agg(
        lower_bound.alias("_from"), upper_bound.alias("_to")
    )
    hashed_df = stored_df.withColumn("_row", F.xxhash64(*stored_df.columns))
    overlaps = (F.col(end_col) >= F.col("_from")) & (F.col(start_col) <= F.col("_to"))
    return (
        join_lookup(hashed_df, bounds_df, [key_col], salt_from="_row")
        .filter(overlaps)
        .select(*stored_df.columns)
    )
