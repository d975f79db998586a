"""JSON parsing and serialization for log records."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglantern.schema import TIMESTAMP_FORMAT, json_key

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def record_json(fields: Iterable[str], keep_nulls: bool = False) -> Column:
    """Serialize the given log columns to a JSON object, preserving their order."""
    record = F.struct(*[F.col(name).alias(json_key(name)) for name in fields])
    options = {
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "ignoreNullFields": str(not keep_nulls).lower(),
    }
    return F.to_json(record, options)


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*\z")


def is_integer(text: Column) -> Column:
    """Check whether the text consists of ASCII digits with an optional leading minus sign."""
    return text.rlike(r"\A-?[0-9]+\z")


def _sentinel(line: Column) -> Column:
    """Return the sentinel key: `~~`, or the line's hash if it may contain a literal or escaped `~~`.

    A constant is preferred because the parser caches keys, and a new key costs more than the rest of the line.
    """
    may_collide = line.contains("~~") | line.contains(r"\u007")
    return F.when(may_collide, F.xxhash64(line).cast("string")).otherwise("~~")


def parse_object(line: Column, schema: str) -> Column:
    """Parse the line as the struct or map type `schema`; return null unless it is exactly one matching JSON object.

    String fields accept any value as compact JSON text. Spark's parser stops after the first value and
    ignores the rest, which would let truncated or concatenated lines through. The line is therefore
    wrapped in an envelope, between two sentinel keys that it cannot forge. The envelope parses to
    just those keys, with one value between them, only if the line was exactly one value.
    """
    sentinel = _sentinel(line)
    envelope = F.concat(
        F.lit('{"found":{"'),
        sentinel,
        F.lit('":['),
        line,
        F.lit('],"/'),
        sentinel,
        F.lit('":[]}}'),
    )
    parsed = F.from_json(
        envelope, f"found map<string, array<{schema}>>, fault string", _STRICT_JSON
    )

    def unwrap_envelope(result: Column) -> Column:
        keys_match = F.map_keys(result["found"]) == F.array(
            sentinel, F.concat(F.lit("/"), sentinel)
        )
        values = F.get(F.map_values(result["found"]), 0)
        return F.when(
            result["fault"].isNull() & keys_match & (F.size(values) == 1), values[0]
        )

    return F.transform(F.array(parsed), unwrap_envelope)[0]


def is_object(line: Column) -> Column:
    """Check whether the line is exactly one JSON object, regardless of its keys and values."""
    return parse_object(line, "struct<>").isNotNull()


def last_value(json_map: Column, key: str | Column) -> Column:
    """Look up a key in a JSON object parsed as a map, returning the last value if the key is duplicated."""
    position_from_end = F.array_position(F.reverse(F.map_keys(json_map)), key).cast(
        "int"
    )
    return F.get(F.map_values(json_map), F.size(json_map) - position_from_end)


def deduplicate_keys(json_map: Column) -> Column:
    """Deduplicate the keys of a JSON object parsed as a map, keeping each key's first position and last value."""
    keys = F.array_distinct(F.map_keys(json_map))
    deduplicated = F.map_from_arrays(
        keys, F.transform(keys, lambda key: last_value(json_map, key))
    )
    return F.when(F.size(keys) < F.size(json_map), deduplicated).otherwise(json_map)
