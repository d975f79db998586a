"""Schemas for log records and job input tables."""

from collections.abc import Mapping

# Request log fields and their Spark types, in the order that servers write them.
RECORD_TYPES = {
    "logged_at": "timestamp_ntz",
    "user_name": "string",
    "user_role": "string",
    "department": "string",
    "ip_address": "string",
    "method": "string",
    "endpoint": "string",
    "status_code": "string",
    "response_time": "bigint",
    "user_agent": "string",
    "device": "string",
    "browser": "string",
    "referrer": "string",
    "bytes_sent": "bigint",
    "bytes_received": "bigint",
    "suspicious_pattern": "string",
    "suspicious_action": "string",
    "severity": "string",
    "failed_attempts": "bigint",
    "requests_per_minute": "bigint",
    "malicious_payload": "string",
    "label": "int",
}
RECORD_FIELDS = tuple(RECORD_TYPES)

# Stored records also have an ID assigned at ingestion.
LOG_TYPES = {"log_id": "bigint", **RECORD_TYPES}

# Only suspicious records have these fields, so using them as model features causes label leakage.
ATTACK_FIELDS = (
    "suspicious_pattern",
    "suspicious_action",
    "severity",
    "failed_attempts",
    "requests_per_minute",
    "malicious_payload",
)

SEVERITIES = ("low", "medium", "high", "critical")

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_JSON_KEYS = {"logged_at": "timestamp", "user_name": "user"}


def json_key(column: str) -> str:
    """Return the JSON Lines key for a log column."""
    return _JSON_KEYS.get(column, column)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


TABLE_SCHEMAS = {
    "request_logs": to_ddl(LOG_TYPES),
    "log_lines": "line_id bigint, upload_id bigint, line_no bigint, line string",
    "log_uploads": "upload_id bigint, file_path string, uploaded_at timestamp_ntz",
    "accounts": "user_name string, user_role string, department string",
    "api_routes": "route string, method string, kind string, normal_min_ms bigint, normal_max_ms bigint",
    "ip_regions": "ip_prefix string, geo_region string",
    "ip_watchlist": "ip_address string, listed_at timestamp_ntz, feed string",
    "stop_words": "word string",
    "model_terms": "term string, idf double, weight double",
}
