"""Schema inference for raw log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.json_text import is_blank, is_integer, parse_object
from loglantern.functions.measures import sum_or_zero
from loglantern.plans.barriers import with_column_once

CORRUPT_FIELD = "_corrupt_record"


def _json_type(value: Column) -> Column:
    """Return the JSON type of a value, given as JSON text in which only strings start with a space."""
    return (
        F.when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(is_integer(value), "integer")
        .when(value.isNotNull(), "number")
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Return one `(field, kind)` row per line and top-level key; `kind` is null for a null value."""
    line = F.col("line")
    keys = F.col("keys")
    values = F.col("values")
    # Parsed as strings, 207 and "207" are indistinguishable. Inserting a space after every quote
    # does not affect JSON validity and gives only string values a leading space.
    marked = parse_object(
        F.replace(line, F.lit('"'), F.lit('" ')), "map<string,string>"
    )
    parsed = with_column_once(
        lines.filter(~is_blank(line)), "values", F.map_values(marked)
    ).select(
        F.when(values.isNull(), F.array(F.lit(CORRUPT_FIELD)))
        .otherwise(F.json_object_keys(line))
        .alias("keys"),
        F.coalesce(values, F.array(F.lit(" "))).alias("values"),
    )
    is_overridden = F.col("repeats") & F.array_contains(
        F.slice(keys, F.col("pos") + 2, F.size(keys)), F.col("field")
    )
    return (
        parsed.withColumn("repeats", F.size(F.array_distinct(keys)) < F.size(keys))
        .select("*", F.posexplode_outer(keys).alias("pos", "field"))
        .filter(F.col("field").isNotNull() & ~is_overridden)
        .select("field", _json_type(values[F.col("pos")]).alias("kind"))
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the type of each top-level key, and count the lines where it is present and non-null.

    Integers mixed with other numbers widen to `number`; any other mix falls back to `string`. Lines
    that are not a single JSON object are counted under `_corrupt_record`.
    """
    json_types = F.col("kinds")
    inferred_type = (
        F.when(F.size(json_types) == 1, json_types[0])
        .when(json_types == F.lit(["integer", "number"]), "number")
        .otherwise("string")
    )
    return (
        _explode_fields(lines)
        .groupBy("field", "kind")
        .count()
        .groupBy("field")
        .agg(
            F.sort_array(F.collect_list("kind")).alias("kinds"),
            F.sum("count").alias("present"),
            sum_or_zero(F.when(F.col("kind").isNotNull(), F.col("count"))).alias(
                "non_null"
            ),
        )
        .select("field", inferred_type.alias("inferred_type"), "present", "non_null")
    )
