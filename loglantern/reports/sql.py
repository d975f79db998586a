"""DuckDB reference queries that define the expected output of the reports."""

from loglantern.functions.requests import ERROR_REASONS
from loglantern.functions.sql import (
    ERRORS,
    IS_ERROR,
    PARSED_LINES,
    ROUTED_LOGS,
    SUSPICIOUS,
    session_rows,
)


def _build_distribution_sql(field: str) -> str:
    return f"SELECT {field}, count(*) AS records FROM request_logs GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"


def _build_section_sql(field: str) -> str:
    return f"SELECT '{field}', {field}, count(*) FROM logs GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST"


_DASHBOARD = f"""
    SELECT 'total' AS section, NULL::VARCHAR AS item, count(*)::DOUBLE AS value FROM logs HAVING count(*) > 0
    UNION ALL SELECT 'errors', status_code, count(*) FROM logs WHERE {IS_ERROR} GROUP BY 2
    UNION ALL SELECT 'hour', hour(logged_at)::VARCHAR, count(*) FROM logs GROUP BY 2
    UNION ALL ({_build_section_sql("method")}) UNION ALL ({_build_section_sql("device")}) UNION ALL ({_build_section_sql("suspicious_pattern")})
    UNION ALL ({_build_section_sql("ip_address")} LIMIT 10)
    UNION ALL ({_build_section_sql("endpoint")} LIMIT 10)
    UNION ALL ({_build_section_sql("referrer")} LIMIT 10)
    UNION ALL SELECT 'response_time', unnest(['avg', 'max', 'min']),
                     unnest([avg(response_time), max(response_time), min(response_time)])
              FROM logs HAVING count(*) > 0
"""

LOG_REPORT = f"WITH logs AS (FROM request_logs) {_DASHBOARD}"

DASHBOARD_REPORT = f"""
    WITH logs AS (
        SELECT doc, logged_at, doc ->> 'status_code' AS status_code, doc ->> 'method' AS method,
               doc ->> 'device' AS device, doc ->> 'suspicious_pattern' AS suspicious_pattern,
               doc ->> 'ip_address' AS ip_address, doc ->> 'endpoint' AS endpoint, doc ->> 'referrer' AS referrer,
               CASE WHEN regexp_full_match(doc ->> 'response_time', '-?[0-9]+')
                    THEN doc ->> 'response_time' END::DOUBLE AS response_time
        FROM ({PARSED_LINES}) WHERE NOT blank)
    SELECT * FROM ({_DASHBOARD})
    WHERE section IN ('total', 'errors', 'method', 'ip_address', 'endpoint')
       OR replace(section, 'hour', 'timestamp') IN (SELECT unnest(json_keys(doc)) FROM logs)
"""

DAILY_LOG_REPORT = f"""
    SELECT logged_at::DATE AS log_date, section, item, count(*) AS records,
           row_number() OVER (PARTITION BY log_date, section ORDER BY count(*) DESC, item NULLS LAST)::INT AS place
    FROM (SELECT logged_at, status_code,
                 unnest(['total', 'errors', 'method', 'device', 'browser', 'suspicious_pattern',
                         'ip_address', 'endpoint', 'referrer']) AS section,
                 unnest([NULL, status_code, method, device, browser, suspicious_pattern,
                         ip_address, endpoint, referrer]) AS item
          FROM request_logs)
    WHERE section <> 'errors' OR {IS_ERROR}
    GROUP BY log_date, section, item
    QUALIFY place <= 10 OR section NOT IN ('ip_address', 'endpoint', 'referrer')
"""

TOTAL_LOGS = "SELECT count(*) AS records FROM request_logs"
ERROR_ROWS = f"SELECT * FROM request_logs WHERE {IS_ERROR}"
ERROR_FREQUENCY = (
    f"SELECT status_code, count(*) AS records FROM ({ERROR_ROWS}) GROUP BY 1"
)
ERROR_TYPES = f"SELECT status_code, (MAP {ERROR_REASONS})[status_code] AS reason, records FROM ({ERROR_FREQUENCY})"
TRAFFIC_BY_HOUR = "SELECT hour(logged_at)::INT AS hour, count(*) AS records FROM request_logs GROUP BY 1"
TRAFFIC_BY_DATE = "SELECT logged_at::DATE AS log_date, count(*) AS records FROM request_logs GROUP BY 1"
METHOD_DISTRIBUTION = _build_distribution_sql("method")
DEVICE_DISTRIBUTION = _build_distribution_sql("device")
BROWSER_DISTRIBUTION = _build_distribution_sql("browser")
SUSPICIOUS_PATTERN_DISTRIBUTION = _build_distribution_sql("suspicious_pattern")
TOP_IPS = f"{_build_distribution_sql('ip_address')} LIMIT 10"
TOP_ENDPOINTS = f"{_build_distribution_sql('endpoint')} LIMIT 10"
TOP_REFERRERS = f"{_build_distribution_sql('referrer')} LIMIT 10"

_TIME_STATISTICS = "avg(response_time) AS avg_ms, max(response_time) AS max_ms, min(response_time) AS min_ms"
RESPONSE_TIME_STATS = f"SELECT {_TIME_STATISTICS} FROM request_logs"


def _build_peak_traffic_sql(unit: str) -> str:
    return f"""
        SELECT logged_at::DATE AS log_date, date_trunc('{unit}', logged_at) AS began, count(*) AS n
        FROM request_logs GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY n DESC, began) = 1
    """


TRAFFIC_PEAKS = f"""
    WITH h AS ({_build_peak_traffic_sql("hour")}), m AS ({_build_peak_traffic_sql("minute")})
    SELECT log_date, records, hour(h.began)::INT AS peak_hour, h.n AS peak_hour_records,
           m.began AS peak_minute, m.n AS peak_minute_records, h.n / (records / 24) AS peak_to_mean
    FROM ({TRAFFIC_BY_DATE}) JOIN h USING (log_date) JOIN m USING (log_date)
"""

HOURLY_ERROR_RATE = """
    SELECT *, (client_errors + server_errors) / records AS error_rate,
           sum(client_errors + server_errors) OVER earlier / sum(records) OVER earlier AS prior_error_rate
    FROM (SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS records,
                 count(*) FILTER (status_code LIKE '4%') AS client_errors,
                 count(*) FILTER (status_code LIKE '5%') AS server_errors
          FROM request_logs WHERE logged_at IS NOT NULL GROUP BY 1)
    WINDOW earlier AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""

SERVER_ERROR_EPISODES = """
    WITH slotted AS (
        SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS slot, user_name, status_code LIKE '5%' AS failed
        FROM request_logs WHERE logged_at IS NOT NULL),
    bad AS (
        SELECT slot, slot - row_number() OVER (ORDER BY slot) * INTERVAL 5 MINUTE AS episode
        FROM slotted GROUP BY slot HAVING 5 * count(*) FILTER (failed) > count(*))
    SELECT min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at, count(*) AS records,
           count(*) FILTER (failed) AS server_errors, count(DISTINCT user_name) FILTER (failed) AS users_hit
    FROM slotted JOIN bad USING (slot) GROUP BY episode
"""

ROUTE_PERFORMANCE = f"""
    SELECT route, count(log_id) AS records, {ERRORS},
           avg(response_time) AS avg_ms, min(response_time) AS min_ms, max(response_time) AS max_ms,
           count(*) FILTER (response_time < normal_min_ms) AS below_band,
           count(*) FILTER (response_time > normal_max_ms) AS above_band
    FROM ({ROUTED_LOGS}) FULL JOIN (SELECT route FROM api_routes) USING (route) GROUP BY 1
"""

LATENCY_PERCENTILES = f"""
    SELECT log_date, route, len(times) AS records, times[(records * 50 + 99) // 100] AS p50_ms,
           times[(records * 95 + 99) // 100] AS p95_ms, times[(records * 99 + 99) // 100] AS p99_ms
    FROM (SELECT logged_at::DATE AS log_date, route, list(response_time ORDER BY response_time) AS times
          FROM ({ROUTED_LOGS}) WHERE logged_at IS NOT NULL AND response_time IS NOT NULL GROUP BY 1, 2)
"""

ROUTE_TRANSITIONS = f"""
    SELECT from_route, to_route, count(*) AS moves, count(DISTINCT user_name) AS users,
           count(*) / sum(count(*)) OVER (PARTITION BY from_route) AS share
    FROM (SELECT user_name, coalesce(route, '(other)') AS to_route, lag(to_route) OVER calls AS from_route,
                 logged_at - lag(logged_at) OVER calls AS pause
          FROM ({ROUTED_LOGS}) WHERE user_name IS NOT NULL AND logged_at IS NOT NULL
          WINDOW calls AS (PARTITION BY user_name ORDER BY logged_at, log_id))
    WHERE pause <= INTERVAL 30 MINUTE GROUP BY 1, 2
"""

DEVICE_BROWSER_TOTALS = f"""
    SELECT ['device_browser', 'device', 'browser', 'total'][grouping(device, browser) + 1] AS level, device, browser,
           count(*) AS records, count(*) / (SELECT nullif(count(*), 0) FROM request_logs) AS share, {ERRORS},
           avg(response_time) AS avg_ms
    FROM request_logs GROUP BY CUBE (device, browser)
"""

USER_AGENT_BREAKDOWN = r"""
    SELECT agent_system, agent_browser, count(*) AS records, count(*) FILTER (browser <> agent_browser) AS mismatches
    FROM (SELECT browser, regexp_extract_all(user_agent, '; ([^)]*)\)', 1)[1] AS agent_system,
                 regexp_extract_all(user_agent, '(?:^| )([A-Za-z]+)/[0-9.]+$', 1)[1] AS agent_browser
          FROM request_logs)
    GROUP BY 1, 2
"""

REFERRER_SOURCES = rf"""
    SELECT CASE WHEN coalesce(origin, '') IN ('', '-') THEN 'none'
                WHEN regexp_matches(origin, '^https?://') THEN 'url' ELSE 'tag' END AS kind,
           CASE kind WHEN 'tag' THEN origin
                     WHEN 'url' THEN regexp_replace(regexp_extract(origin, '://([^/:?#]*)', 1), '^www\.', '')
           END AS source,
           count(*) AS records, count(DISTINCT ip_address) AS addresses, {SUSPICIOUS}
    FROM (SELECT *, lower(trim(referrer, ' ')) AS origin FROM request_logs) GROUP BY ALL
"""

REGION_TRAFFIC = f"""
    SELECT geo_region, count(*) AS records, count(DISTINCT ip_address) AS addresses, {ERRORS}, {SUSPICIOUS},
           coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
    FROM (SELECT *, (SELECT arg_max(geo_region, length(ip_prefix)) FROM ip_regions
                     WHERE starts_with(ip_address, ip_prefix)) AS geo_region
          FROM request_logs)
    GROUP BY 1
"""

DEPARTMENT_USAGE = f"""
    SELECT a.department, a.user_role, count(DISTINCT user_name) AS accounts,
           count(*) FILTER (log_id IS NULL) AS idle_accounts, count(log_id) AS records, {SUSPICIOUS},
           coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
           coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received
    FROM accounts a LEFT JOIN request_logs USING (user_name) GROUP BY 1, 2
"""

ADDRESS_SESSIONS = f"""
    SELECT ip_address, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS records,
           count(DISTINCT user_name) AS users, {ERRORS}, {SUSPICIOUS},
           first(endpoint ORDER BY logged_at, log_id) AS entry_endpoint,
           last(endpoint ORDER BY logged_at, log_id) AS exit_endpoint
    FROM ({session_rows("ip_address")}) GROUP BY ip_address, visit
"""

PURCHASE_FUNNEL = f"""
    SELECT log_date, device, count(*) AS visits, count(*) FILTER (steps LIKE '%<browse>%') AS browsed,
           count(*) FILTER (steps LIKE '%<browse>%<order>%') AS ordered,
           count(*) FILTER (steps LIKE '%<browse>%<order>%<payment>%') AS paid, paid / visits AS conversion
    FROM (SELECT min(logged_at)::DATE AS log_date, first(device ORDER BY logged_at, log_id) AS device,
                 string_agg('<' || kind || '>' ORDER BY logged_at, log_id) FILTER (status_code LIKE '2%') AS steps
          FROM ({session_rows("user_name")}) JOIN (SELECT log_id, kind FROM ({ROUTED_LOGS})) USING (log_id)
          GROUP BY user_name, visit)
    GROUP BY 1, 2
"""
