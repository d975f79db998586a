"""Optimizer barriers that prevent expensive expressions from being re-evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parse
    followed by a filter parses twice. Wrapping the expression in a generator blocks this pushdown.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
