"""Compute all dashboard panels in a single scan, as `(section, item, value)` rows.

The pipeline has three steps, shared with the live dashboard: `tally` aggregates by section and
item, `truncate_top_lists` applies the top-k limit, and `present` formats the result.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.functions.json_text import (
    is_blank,
    is_integer,
    last_value,
    parse_object,
)
from loglantern.functions.measures import record_count
from loglantern.functions.requests import is_error
from loglantern.functions.times import parse_time
from loglantern.operators.ranking import top_k_per_group
from loglantern.plans.barriers import with_column_once
from loglantern.plans.sizing import ensure_parallelism
from loglantern.reports.panels import TOP_LIST_LENGTH, order_by_count_desc
from loglantern.schema import json_key
from loglantern.sources.json_lines import open_lines

# Maps each section after `total` to its source log field, in display order.
SECTION_FIELDS = {
    "errors": "status_code",
    "hour": "logged_at",
    "ip_address": "ip_address",
    "endpoint": "endpoint",
    "method": "method",
    "device": "device",
    "response_time": "response_time",
    "referrer": "referrer",
    "suspicious_pattern": "suspicious_pattern",
}
TOP_LIST_SECTIONS = ("ip_address", "endpoint", "referrer")
OPTIONAL_SECTIONS = (
    "hour",
    "device",
    "response_time",
    "referrer",
    "suspicious_pattern",
)


def explode_sections(
    logs: DataFrame, sections: Iterable[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Unpivot each request into one `(section, item)` row per applicable section."""
    null_item = F.lit(None).cast("string")
    derived_exprs = {
        "total": null_item,
        "errors": F.when(is_error(), F.col("status_code")),
        "hour": F.hour("logged_at").cast("string"),
        "response_time": null_item,
    }
    item_exprs = {
        section: derived_exprs.get(section, F.col(section)) for section in sections
    }
    id_cols = logs.select(*passthrough_cols).columns
    return (
        logs.select(
            *passthrough_cols,
            *[expr.alias(section) for section, expr in item_exprs.items()],
        )
        .unpivot(id_cols, list(item_exprs), "section", "item")
        .filter((F.col("section") != "errors") | F.col("item").isNotNull())
    )


def tally(logs: DataFrame, *flags: str) -> DataFrame:
    """Count requests by section and item, with latency statistics on the `response_time` row.

    Sections whose source column is missing from `logs` are skipped. Each boolean column in `flags` is
    aggregated with a logical OR over the group's requests.
    """
    sections = [
        "total",
        *[
            section
            for section, field in SECTION_FIELDS.items()
            if field in logs.columns
        ],
    ]
    response_time = (
        F.col("response_time") if "response_time" in sections else F.lit(None)
    )
    section_latency = F.when(F.col("section") == "response_time", F.col("elapsed"))
    return (
        explode_sections(
            logs, sections, response_time.cast("double").alias("elapsed"), *flags
        )
        .groupBy("section", "item")
        .agg(
            record_count(),
            F.avg(section_latency).alias("avg"),
            F.max(section_latency).alias("max"),
            F.min(section_latency).alias("min"),
            *[F.bool_or(flag).alias(flag) for flag in flags],
        )
    )


def truncate_top_lists(
    counts: DataFrame, k: int = TOP_LIST_LENGTH, per: Sequence[str] = ()
) -> DataFrame:
    """Limit each top list to `k` items within each `per` group, leaving other sections unchanged."""
    # Items in other sections each get their own ranking group, so they rank first and are always kept.
    keyed = counts.withColumn(
        "_alone", F.when(~F.col("section").isin(*TOP_LIST_SECTIONS), F.col("item"))
    )
    return top_k_per_group(
        keyed, [*per, "section", "_alone"], order_by_count_desc("item"), k
    ).select(*counts.columns)


def present(counts: DataFrame) -> DataFrame:
    """Format counts as report rows: sections in display order, hours ascending, other items by count descending."""
    section, item = F.col("section"), F.col("item")

    def build_entry(name: Column, value_col: str) -> Column:
        return F.struct(
            name.alias("item"), F.col(value_col).cast("double").alias("value")
        )

    statistics = F.array(
        *[build_entry(F.lit(name), name) for name in ("avg", "max", "min")]
    )
    entries = F.when(section == "response_time", statistics).otherwise(
        F.array(build_entry(item, "records"))
    )
    item_sort_key = F.when(section == "hour", item.try_cast("int")).when(
        section != "response_time", -F.col("value")
    )
    return counts.select(section, F.inline(entries)).orderBy(
        F.array_position(F.lit(["total", *SECTION_FIELDS]), section),
        item_sort_key.asc_nulls_last(),
        item.asc_nulls_last(),
    )


def report_from_logs(logs: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Build the dashboard report from typed logs."""
    return present(truncate_top_lists(tally(logs), k))


def report_from_lines(lines: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Build the dashboard report from raw JSON lines, discovering their fields in the same pass.

    Parsing is permissive: a malformed line counts as a record with no fields, and a malformed
    timestamp or number becomes null. An optional section is omitted if no line contains its key.
    """
    line = F.col("line")
    parsed = with_column_once(
        lines.filter(~is_blank(line)),
        "members",
        parse_object(line, "map<string,string>"),
    )
    return report_from_members(parsed, k)


def report_from_members(parsed: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Build the dashboard report from the parsed `members` map column, which is null for malformed lines."""
    members = F.col("members")
    key_flags = {
        f"has_{section}": F.map_contains_key(members, json_key(SECTION_FIELDS[section]))
        for section in OPTIONAL_SECTIONS
    }
    extracted = parsed.withColumns(
        {
            field: last_value(members, json_key(field))
            for field in SECTION_FIELDS.values()
        }
    )
    latency = F.col("response_time")
    typed_cols = {
        "logged_at": parse_time(F.col("logged_at")),
        "response_time": F.when(is_integer(latency), latency),
    }
    counts = truncate_top_lists(
        tally(extracted.withColumns(typed_cols | key_flags), *key_flags), k
    )

    has_key = F.coalesce(
        *[
            F.when(F.col("section") == name, F.col(f"has_{name}"))
            for name in OPTIONAL_SECTIONS
        ]
    )
    is_included = ~F.col("section").isin(*OPTIONAL_SECTIONS) | F.bool_or(has_key).over(
        Window.partitionBy("section")
    )
    return present(counts.withColumn("wanted", is_included).filter("wanted"))


def dashboard_report(
    spark: SparkSession, source: str, k: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Build the dashboard from a JSON Lines directory or raw lines table; raise `InputError` if it has no records."""
    lines = open_lines(spark, source).select("line")
    if lines.filter(~is_blank(F.col("line"))).isEmpty():
        raise InputError(f"There are no log records in {source}.")
    return report_from_lines(ensure_parallelism(lines), k)
