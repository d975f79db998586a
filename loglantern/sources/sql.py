"""DuckDB reference SQL for the source and sink queries."""

from loglantern.functions.sql import record_json
from loglantern.schema import LOG_TYPES

PUBLISH_LOGS = (
    "SELECT * REPLACE (date_trunc('second', logged_at) AS logged_at) FROM request_logs"
)
WRITE_LOGS = f"SELECT {record_json(LOG_TYPES)} AS line FROM request_logs"
