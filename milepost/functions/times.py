"""Timestamp, date and time window helpers that use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    replace,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

from milepost.functions.numbers import floor_divide

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_WIRE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def wire_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` timestamp. Return null if malformed or invalid."""
    return when(
        text.rlike(_WIRE_TIMESTAMP_PATTERN),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def wire_timestamp(timestamp: Column | None = None) -> Column:
    """Format a timestamp (the current time by default) in the device wire format.

    Fractional seconds have six digits and are omitted when zero.
    """
    timestamp = current_timestamp() if timestamp is None else timestamp
    csv_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    # Unlike date_format, to_csv takes its time zone as an option.
    text = to_csv(struct(timestamp), csv_options)
    return when(timestamp.isNotNull(), replace(text, lit(".000000")))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of a timestamp's tumbling window, counted from the Unix epoch."""
    return floor_divide(unix_micros(timestamp), micros(duration))


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing a timestamp."""
    return timestamp_micros(window_index(timestamp, duration) * micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(window_index(timestamp, HOUR), lit(24))
