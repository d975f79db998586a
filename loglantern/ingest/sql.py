"""DuckDB SQL reference implementations of the ingestion queries."""

from loglantern.functions.sql import PARSED_LINES, SUSPICIOUS
from loglantern.schema import ATTACK_FIELDS, RECORD_FIELDS, RECORD_TYPES, json_key

_BAD_NUMBER = " OR ".join(
    f"((doc ->> '{name}') IS NOT NULL AND (json_type(doc, '{name}') NOT IN ('BIGINT', 'UBIGINT')"
    f" OR try_cast(doc ->> '{name}' AS {data_type}) IS NULL))"
    for name, data_type in RECORD_TYPES.items()
    if data_type in ("int", "bigint")
)

_LOADED_FIELDS = ", ".join(
    f"CASE WHEN verdict = 'loaded' THEN doc ->> '{json_key(name)}' END::{data_type} AS {name}"
    for name, data_type in RECORD_TYPES.items()
    if name != "logged_at"
)

INGEST_LOG_LINES = f"""
    SELECT line_id, upload_id, verdict, CASE WHEN verdict = 'loaded' THEN logged_at END AS logged_at, {_LOADED_FIELDS}
    FROM (SELECT DISTINCT *, CASE WHEN doc IS NULL THEN 'not_json'
                                  WHEN (doc ->> 'timestamp') IS NOT NULL AND logged_at IS NULL THEN 'bad_timestamp'
                                  WHEN {_BAD_NUMBER} THEN 'bad_number' ELSE 'loaded' END AS verdict
          FROM ({PARSED_LINES}) WHERE NOT blank)
"""

_CURRENT_UPLOADS = """
    SELECT * FROM log_uploads
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1
"""

MERGE_UPLOADS = f"""
    SELECT DISTINCT line_id, file_path, upload_id, uploaded_at, line_no, line
    FROM log_lines JOIN ({_CURRENT_UPLOADS}) USING (upload_id)
"""

REFRESH_DAILY_COUNTS = f"""
    SELECT logged_at::DATE AS log_date, doc ->> 'status_code' AS status_code, count(DISTINCT line_id) AS records,
           count(DISTINCT line_id) FILTER ((doc -> 'label')::VARCHAR = '1') AS suspicious
    FROM ({PARSED_LINES}) JOIN ({_CURRENT_UPLOADS}) USING (upload_id)
    WHERE doc IS NOT NULL GROUP BY ALL
"""

INFERRED_LOG_SCHEMA = f"""
    WITH parsed AS ({PARSED_LINES}),
    members AS (
        SELECT field, nullif(replace(json_type(doc, '/' || field), 'UBIGINT', 'BIGINT'), 'NULL') AS kind
        FROM (SELECT doc, unnest(json_keys(doc)) AS field FROM parsed)
        UNION ALL SELECT '_corrupt_record', 'VARCHAR' FROM parsed WHERE doc IS NULL AND NOT blank)
    SELECT field,
           CASE WHEN bool_and(kind = 'BIGINT') THEN 'integer' WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'number'
                WHEN min(kind) = max(kind) AND min(kind) <> 'VARCHAR' THEN lower(min(kind))
                ELSE 'string' END AS inferred_type,
           count(*) AS present, count(kind) AS non_null
    FROM members GROUP BY field
"""

STRICT_UPLOAD_CHECK = f"""
    SELECT upload_id, file_path, count(*) FILTER (blank) AS blank_lines, count(doc) AS records,
           count(*) FILTER (NOT blank AND doc IS NULL) AS bad_lines,
           min(line_no) FILTER (NOT blank AND doc IS NULL) AS first_bad_line,
           CASE WHEN bad_lines > 0 THEN 'rejected' WHEN records = 0 THEN 'empty' ELSE 'accepted' END AS verdict
    FROM log_uploads LEFT JOIN (SELECT DISTINCT * FROM ({PARSED_LINES})) USING (upload_id)
    GROUP BY upload_id, file_path
"""

UPLOAD_LATENESS = f"""
    SELECT log_date, (arrived_on - log_date)::INT AS days_late, count(*) AS records,
           sum(count(*)) OVER (PARTITION BY log_date ORDER BY days_late)
               / sum(count(*)) OVER (PARTITION BY log_date) AS complete_share
    FROM (SELECT logged_at::DATE AS log_date, min(uploaded_at)::DATE AS arrived_on
          FROM ({PARSED_LINES}) JOIN log_uploads USING (upload_id)
          WHERE logged_at IS NOT NULL GROUP BY file_path, line, logged_at)
    GROUP BY log_date, days_late
"""

_ANY_MISSING = " OR ".join(
    f"{name} IS NULL" for name in RECORD_FIELDS if name not in ATTACK_FIELDS
)
_ANY_ATTACK_FIELD = " OR ".join(f"{name} IS NOT NULL" for name in ATTACK_FIELDS)

RECORD_RULE_VIOLATIONS = f"""
    SELECT log_id, 'missing_field' AS rule FROM request_logs WHERE {_ANY_MISSING}
    UNION ALL SELECT log_id, 'bad_status' FROM request_logs WHERE NOT regexp_full_match(status_code, '[0-9][0-9][0-9]')
    UNION ALL SELECT log_id, 'negative_number' FROM request_logs
        WHERE response_time < 0 OR bytes_sent < 0 OR bytes_received < 0
    UNION ALL SELECT log_id, 'bad_label' FROM request_logs WHERE label NOT IN (0, 1)
    UNION ALL SELECT log_id, 'unexpected_attack_field' FROM request_logs
        WHERE label IS DISTINCT FROM 1 AND ({_ANY_ATTACK_FIELD})
    UNION ALL SELECT log_id, 'missing_attack_field' FROM request_logs
        WHERE label = 1 AND (suspicious_pattern IS NULL OR suspicious_action IS NULL OR severity IS NULL)
    UNION ALL SELECT log_id, 'detail_mismatch' FROM request_logs
        WHERE (failed_attempts IS NULL) <> (suspicious_pattern IS DISTINCT FROM 'brute_force')
           OR (requests_per_minute IS NULL) <> (suspicious_pattern IS DISTINCT FROM 'data_scraping')
           OR (malicious_payload IS NULL) <> (suspicious_pattern IS DISTINCT FROM 'injection_attempt')
"""

LOG_FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS "nulls",
           coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS non_nulls, count(v) AS distinct_values,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count, max(length(v))::INT AS max_length
    FROM (SELECT {name}::VARCHAR AS v, count(*) AS n
          FROM (SELECT * REPLACE (date_trunc('second', logged_at) AS logged_at) FROM request_logs) GROUP BY v)
    """ for name in RECORD_FIELDS)

EXPIRE_OLD_LOGS = f"""
    SELECT if(logged_at < TIMESTAMP '2025-03-25', 'summary', 'raw') AS tier,
           date_trunc('hour', logged_at) AS hour_start, method, status_code, count(*) AS records, {SUSPICIOUS},
           avg(response_time) AS avg_ms, min(response_time) AS min_ms, max(response_time) AS max_ms
    FROM request_logs GROUP BY 1, 2, 3, 4
"""
