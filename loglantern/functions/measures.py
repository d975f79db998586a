"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglantern.functions.requests import is_error, is_suspicious


def record_count() -> Column:
    """Count rows, aliased as `records`."""
    return F.count("*").alias("records")


def error_count() -> Column:
    """Count failed requests, aliased as `errors`."""
    return F.count_if(is_error()).alias("errors")


def suspicious_count() -> Column:
    """Count requests labelled 1, aliased as `suspicious`."""
    return F.count_if(is_suspicious()).alias("suspicious")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sums(*columns: str) -> list[Column]:
    """Apply `sum_or_zero` to each column, keeping its name."""
    return [sum_or_zero(name).alias(name) for name in columns]


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
