"""DuckDB reference queries for each streaming job's output after all input has been processed."""

from loglantern.classifier.sql import SCORED_LOGS
from loglantern.functions.sql import ERRORS, ROUTED_LOGS, SUSPICIOUS, session_rows
from loglantern.ingest.sql import INGEST_LOG_LINES
from loglantern.reports.sql import LOG_REPORT

STREAM_INGEST_LINES = f"""
    SELECT verdict, logged_at::DATE AS log_date, count(*) AS lines, {SUSPICIOUS} FROM ({INGEST_LOG_LINES}) GROUP BY 1, 2
"""

STREAM_DASHBOARD_REPORT = LOG_REPORT

STREAM_ERROR_WINDOWS = f"""
    SELECT window_start, count(*) AS records, {ERRORS}, errors / records AS error_rate,
           avg(response_time) AS avg_ms, max(response_time) AS max_ms
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, logged_at) - unnest([0, 5]) * INTERVAL 1 MINUTE AS window_start
          FROM request_logs WHERE logged_at IS NOT NULL)
    GROUP BY 1
"""

STREAM_ADDRESS_PROFILES = f"""
    SELECT ip_address, count(*) AS records, {ERRORS}, {SUSPICIOUS}, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
           min(logged_at) AS first_seen, max(logged_at) AS last_seen,
           last(user_name ORDER BY logged_at, log_id) FILTER (logged_at IS NOT NULL) AS last_user,
           last(endpoint ORDER BY logged_at, log_id) FILTER (logged_at IS NOT NULL) AS last_endpoint
    FROM request_logs WHERE ip_address IS NOT NULL GROUP BY 1
"""

STREAM_USER_SESSIONS = f"""
    SELECT user_name, min(logged_at) AS started_at, max(logged_at) AS ended_at,
           count(*) AS records, {ERRORS}, {SUSPICIOUS}
    FROM ({session_rows("user_name")}) GROUP BY user_name, visit
"""

STREAM_SCORING_ALERTS = f"""
    SELECT log_id, logged_at, ip_address, endpoint, probability,
           EXISTS (FROM ip_watchlist w WHERE w.ip_address = s.ip_address AND w.listed_at <= s.logged_at) AS watchlisted
    FROM ({SCORED_LOGS}) s WHERE flagged
"""

STREAM_LOGIN_TAKEOVERS = f"""
    WITH logins AS (FROM ({ROUTED_LOGS}) WHERE kind = 'login')
    SELECT s.log_id, s.user_name, s.ip_address, s.logged_at, count(*) AS failures
    FROM logins s JOIN logins f ON f.user_name = s.user_name
        AND f.logged_at >= s.logged_at - INTERVAL 10 MINUTE AND f.logged_at < s.logged_at
    WHERE s.status_code LIKE '2%' AND f.status_code IN ('401', '403') GROUP BY ALL HAVING count(*) >= 5
"""
