"""DuckDB SQL fragments shared by the reference queries.

Each package's `sql` module defines simple reference queries that are not designed to scale. The tests
compare the Spark jobs' results against them.
"""

from collections.abc import Iterable

from loglantern.schema import json_key

IS_ERROR = "left(status_code, 1) IN ('4', '5')"
ERRORS = f"count(*) FILTER ({IS_ERROR}) AS errors"
SUSPICIOUS = "count(*) FILTER (label = 1) AS suspicious"

ROUTED_LOGS = """
    SELECT l.*, r.route, r.kind, r.normal_min_ms, r.normal_max_ms
    FROM request_logs l LEFT JOIN api_routes r ON r.route = array_to_string(list_transform(
        string_split(split_part(l.endpoint, '?', 1), '/'),
        lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{id}' ELSE s END), '/')
"""

# Raw lines plus `doc` (the line, if it is a single JSON object) and `logged_at` (its timestamp, if valid).
PARSED_LINES = r"""
    SELECT *, CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S') END AS logged_at
    FROM (SELECT *, trim(line, ' ' || chr(9)) = '' AS blank,
                 CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END::JSON AS doc
          FROM log_lines)
"""


def record_json(fields: Iterable[str], keep_nulls: bool = False) -> str:
    """Build a SQL expression that serializes the given log columns to a JSON object."""
    members = []
    for name in fields:
        value = (
            "strftime(logged_at, '%Y-%m-%d %H:%M:%S')" if name == "logged_at" else name
        )
        json_expr = (
            f"coalesce(to_json({value})::VARCHAR, 'null')"
            if keep_nulls
            else f"to_json({value})::VARCHAR"
        )
        members.append(f"""'"{json_key(name)}":' || {json_expr}""")
    return f"'{{' || concat_ws(',', {', '.join(members)}) || '}}'"


def session_rows(key: str) -> str:
    """Build a query that sessionizes logs by `key`, adding the per-key session number as `visit`."""
    return f"""
        SELECT *, sum(opens) OVER (PARTITION BY {key} ORDER BY logged_at, log_id) AS visit
        FROM (SELECT *, coalesce(logged_at - lag(logged_at) OVER (PARTITION BY {key} ORDER BY logged_at, log_id)
                                 > INTERVAL 30 MINUTE, true)::INT AS opens
              FROM request_logs WHERE {key} IS NOT NULL AND logged_at IS NOT NULL)
    """
