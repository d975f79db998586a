"""Calendar arithmetic on timezone-naive (`timestamp_ntz`) values.

Log timestamps have no time zone. Spark's `date_trunc`, `date_format` and `unix_timestamp` convert them
through the session time zone, which shifts any value that falls in a daylight-saving gap. These
helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Midnight on a Monday before any real timestamp, so time slots align with clock and week boundaries.
SLOT_ORIGIN = datetime(1, 1, 1)

_TIMESTAMP_SHAPE = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def log_date(timestamp_col: str = "logged_at") -> Column:
    """Return the date of a timestamp column, aliased as `log_date`."""
    return F.col(timestamp_col).cast("date").alias("log_date")


def slot_number(width: timedelta, timestamp_col: str = "logged_at") -> Column:
    """Return the index of a timestamp's clock-aligned slot (tumbling window). Adjacent slots differ by one."""
    return F.call_function(
        "div", F.col(timestamp_col) - time_literal(SLOT_ORIGIN), F.lit(width)
    )


def slot_start(width: timedelta, slot_index: Column) -> Column:
    """Return the start timestamp of the given slot."""
    return time_literal(SLOT_ORIGIN) + slot_index * F.lit(width)


def time_text(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a timestamp, returning null if it is invalid."""
    return F.when(text.rlike(_TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))
