"""Column functions for wall-clock (TIMESTAMP_NTZ) timestamps.

The tables store timestamps without a time zone and use any time on 1900-01-01 as an "unset"
sentinel. Spark's built-in formatting and difference functions convert such values through the
session time zone, which shifts those that fall in a daylight-saving gap. These functions do not.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    date_format,
    expr,
    floor,
    hour,
    isnotnull,
    lit,
    lpad,
    make_dt_interval,
    minute,
    second,
    when,
)

from casedesk.functions import ColumnOrName, as_column

UNSET_DAY = date(1900, 1, 1)
HOUR = 3600
DAY = 24 * HOUR


def moment(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def is_unset(time: ColumnOrName) -> Column:
    """Return whether a timestamp is the unset sentinel. Uses a range for predicate pushdown."""
    time = as_column(time)
    return (time >= moment(UNSET_DAY)) & (time < moment(UNSET_DAY + timedelta(days=1)))


def is_set(time: ColumnOrName) -> Column:
    """Return whether a timestamp is not the unset sentinel. Null is neither set nor unset."""
    return ~is_unset(time)


def if_set(time: ColumnOrName) -> Column:
    """Return the timestamp if it is set, otherwise null."""
    return when(is_set(time), as_column(time))


def day_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def hour_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def to_local(utc_time: ColumnOrName, timezone: str) -> Column:
    """Convert a UTC timestamp to local time in `timezone`."""
    return convert_timezone(lit("UTC"), lit(timezone), utc_time)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / HOUR


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the wall-clock seconds since 1970-01-01, rounded down."""
    # Measuring from year 1 keeps the difference non-negative, so truncation always rounds down.
    return (
        seconds_between(moment(date.min), time)
        - (date(1970, 1, 1) - date.min).days * DAY
    )


def time_bucket(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, which is non-decreasing in time."""
    return floor(epoch_seconds(time) / bucket_seconds)


def date_text(time: ColumnOrName, pattern: str = "dd/MM/yyyy") -> Column:
    """Format the date part of a timestamp. `pattern` must not contain time-of-day fields."""
    return date_format(day_of(time), pattern)


def clock_text(time: ColumnOrName, with_seconds: bool = False) -> Column:
    """Format the time of day as HH:mm or HH:mm:ss."""
    extractors = (hour, minute, second) if with_seconds else (hour, minute)
    parts = [lpad(extract(time).cast("string"), 2, "0") for extract in extractors]
    return when(isnotnull(time), concat_ws(":", *parts))


def stamp_text(time: ColumnOrName, with_seconds: bool = False) -> Column:
    """Format a timestamp as dd/MM/yyyy HH:mm or dd/MM/yyyy HH:mm:ss."""
    return concat(date_text(time), lit(" "), clock_text(time, with_seconds))
