"""DuckDB reference SQL for the security reports."""

from loglantern.functions.sql import ROUTED_LOGS

_FAILED_LOGINS = f"""
    SELECT * FROM ({ROUTED_LOGS}) WHERE kind = 'login' AND status_code IN ('401', '403')
        AND ip_address IS NOT NULL AND user_name IS NOT NULL AND logged_at IS NOT NULL
"""

FAILED_LOGIN_BURSTS = f"""
    SELECT ip_address, user_name, max(n) AS peak_failures, min(logged_at) FILTER (n >= 5) AS first_alert_at,
           count(*) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY ip_address, user_name ORDER BY epoch_us(logged_at)
                                   RANGE 599999999 PRECEDING) AS n
          FROM ({_FAILED_LOGINS}))
    GROUP BY 1, 2 HAVING max(n) >= 5
"""

CREDENTIAL_STUFFING_SOURCES = f"""
    SELECT ip_address, date_trunc('hour', logged_at) AS hour_start, count(DISTINCT user_name) AS users_tried,
           count(DISTINCT user_name) FILTER (a.user_role IS NULL) AS unknown_users,
           count(*) AS failures, count(*) FILTER (label = 1) AS labelled
    FROM ({_FAILED_LOGINS}) LEFT JOIN accounts a USING (user_name) GROUP BY 1, 2 HAVING users_tried >= 3
"""

PATH_SCANNING_SOURCES = """
    SELECT ip_address, date_trunc('hour', logged_at) AS hour_start,
           count(DISTINCT split_part(endpoint, '?', 1)) AS paths_tried, count(*) AS misses,
           count(*) FILTER (label = 1) AS labelled
    FROM request_logs
    WHERE status_code = '404' AND ip_address IS NOT NULL AND logged_at IS NOT NULL AND endpoint IS NOT NULL
    GROUP BY 1, 2 HAVING paths_tried >= 10
"""

REQUEST_RATE_PEAKS = """
    SELECT ip_address, count(*) AS records, max(n) AS peak_requests,
           first(logged_at ORDER BY n DESC, logged_at) AS peak_at, max(n) >= 1000 AS scraping
    FROM (SELECT *, count(*) OVER (PARTITION BY ip_address ORDER BY epoch_us(logged_at) RANGE 59999999 PRECEDING) AS n
          FROM request_logs WHERE ip_address IS NOT NULL AND logged_at IS NOT NULL)
    GROUP BY 1
"""

UNAUTHORIZED_ADMIN_ACCESS = f"""
    SELECT user_name, a.user_role AS directory_role, count(*) AS attempts,
           count(*) FILTER (status_code LIKE '2%') AS served, count(DISTINCT ip_address) AS addresses,
           min(logged_at) AS first_at, max(logged_at) AS last_at
    FROM ({ROUTED_LOGS}) LEFT JOIN accounts a USING (user_name)
    WHERE kind = 'admin' AND a.user_role IS DISTINCT FROM 'admin' GROUP BY 1, 2
"""

WATCHLIST_HITS = """
    SELECT ip_address, listed_at, count(*) FILTER (logged_at < listed_at) AS records_before,
           count(*) FILTER (logged_at >= listed_at) AS records_since,
           count(*) FILTER (logged_at >= listed_at AND status_code LIKE '2%') AS served_since,
           count(*) FILTER (logged_at >= listed_at AND label = 1) AS suspicious_since, max(logged_at) AS last_seen
    FROM (SELECT ip_address, min(listed_at) AS listed_at FROM ip_watchlist GROUP BY 1)
    LEFT JOIN request_logs USING (ip_address) GROUP BY 1, 2
"""

ATTACK_SEVERITY_SUMMARY = """
    SELECT suspicious_pattern, count(*) AS records, count(*) FILTER (severity = 'low') AS low,
           count(*) FILTER (severity = 'medium') AS medium, count(*) FILTER (severity = 'high') AS high,
           count(*) FILTER (severity = 'critical') AS critical, records - low - medium - high - critical AS unrated,
           count(DISTINCT ip_address) AS addresses, count(DISTINCT user_name) AS users,
           count(DISTINCT malicious_payload) AS payloads, avg(failed_attempts) AS avg_failed_attempts,
           max(requests_per_minute) AS max_requests_per_minute
    FROM request_logs WHERE suspicious_pattern IS NOT NULL GROUP BY 1
"""
