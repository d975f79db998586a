"""Data quality checks on typed records before they are used for reporting or training."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.measures import sum_or_zero
from loglantern.functions.requests import is_suspicious
from loglantern.functions.times import time_text
from loglantern.schema import ATTACK_FIELDS, RECORD_FIELDS

# Maps each attack pattern to its pattern-specific detail field, if it has one.
PATTERN_DETAILS = {
    "brute_force": "failed_attempts",
    "data_scraping": "requests_per_minute",
    "injection_attempt": "malicious_payload",
}


def record_rules() -> dict[str, Column]:
    """Map each validation rule of the log schema to a condition that is true when a record violates it."""
    required_cols = [F.col(name) for name in RECORD_FIELDS if name not in ATTACK_FIELDS]
    required_attack_cols = [
        F.col(name) for name in ATTACK_FIELDS if name not in PATTERN_DETAILS.values()
    ]
    detail_mismatches = [
        F.col("suspicious_pattern").eqNullSafe(pattern) != F.col(detail).isNotNull()
        for pattern, detail in PATTERN_DETAILS.items()
    ]
    return {
        "missing_field": reduce(or_, [field.isNull() for field in required_cols]),
        "bad_status": ~F.col("status_code").rlike(r"\A[0-9]{3}\z"),
        "negative_number": F.least("response_time", "bytes_sent", "bytes_received") < 0,
        "bad_label": ~F.col("label").isin(0, 1),
        "unexpected_attack_field": ~is_suspicious()
        & reduce(or_, [F.col(name).isNotNull() for name in ATTACK_FIELDS]),
        "missing_attack_field": is_suspicious()
        & reduce(or_, [field.isNull() for field in required_attack_cols]),
        "detail_mismatch": reduce(or_, detail_mismatches),
    }


def rule_violations(logs: DataFrame) -> DataFrame:
    """Return one `(log_id, rule)` row per rule violation, in a single scan with no shuffle."""
    violations = F.array(
        *[F.when(condition, name) for name, condition in record_rules().items()]
    )
    return logs.select("log_id", F.explode(violations).alias("rule")).filter(
        F.col("rule").isNotNull()
    )


def field_profile(logs: DataFrame) -> DataFrame:
    """Profile each record field: null, non-null and distinct counts, most frequent value and maximum length."""
    string_cols = {name: F.col(name).cast("string") for name in RECORD_FIELDS} | {
        "logged_at": time_text(F.col("logged_at"))
    }
    frequencies = (
        logs.withColumns(string_cols)
        .unpivot([], list(RECORD_FIELDS), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    all_fields = logs.sparkSession.range(1).select(
        F.explode(F.lit(list(RECORD_FIELDS))).alias("field")
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))
    )
    return (
        frequencies.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            sum_or_zero(F.when(value.isNull(), count)).alias("nulls"),
            sum_or_zero(F.when(value.isNotNull(), count)).alias("non_nulls"),
            F.count(value).alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
