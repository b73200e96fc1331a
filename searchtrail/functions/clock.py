"""Arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_millis`` and ``timestampdiff`` convert through the session time zone, where
some local times do not exist because of daylight saving. These helpers use only interval
arithmetic, so their results are independent of the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, to_date, trunc

from searchtrail.functions.columns import ColumnOrName, as_column

MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A midnight before all data, so offsets are non-negative and integer division always rounds down.
_ORIGIN = datetime(1, 1, 1)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Convert a naive Python datetime to a ``TIMESTAMP_NTZ`` literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert a Python timedelta to an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def time_bucket_index(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket of width ``bucket_size`` that contains ``timestamp``."""
    return call_function(
        "div",
        as_column(timestamp) - timestamp_ntz_literal(_ORIGIN),
        interval_literal(bucket_size),
    )


def time_bucket_start(bucket_index: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given ``time_bucket_index``."""
    return timestamp_ntz_literal(_ORIGIN) + interval_literal(bucket_size) * as_column(
        bucket_index
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return time_bucket_start(time_bucket_index(timestamp, HOUR), HOUR)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncating both to milliseconds first."""
    return time_bucket_index(end, MILLISECOND) - time_bucket_index(start, MILLISECOND)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the week containing ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def week_number_sql(date_expr: str) -> str:
    """Build SQL for the week index of a date or timestamp, used to partition historical data."""
    return f"floor(datediff(DATE({date_expr}), DATE '{_ORIGIN.date()}') / 7)"
