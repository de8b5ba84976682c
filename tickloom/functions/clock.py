"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
FOUR_HOURS = timedelta(hours=4)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


EPOCH = utc(1970, 1, 1)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // MILLISECOND


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_ms(instant: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return to_millis(instant - EPOCH)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark time windows and watermarks."""
    return f"{to_millis(duration)} milliseconds"


def from_epoch_ms(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if it would overflow."""
    max_epoch_ms = 9 * 10**15
    return timestamp_millis(when(ms.between(-max_epoch_ms, max_epoch_ms), ms))


def add_duration(instant: Column, duration: timedelta) -> Column:
    """Add a fixed duration to `instant`. An interval would follow the session's DST rules."""
    return timestamp_micros(unix_micros(instant) + micros(duration))


def period_number(instant: Column, duration: timedelta) -> Column:
    """Return the number of whole periods since the epoch, negative for earlier timestamps."""
    epoch_micros = unix_micros(instant)
    period_micros = lit(micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_week(instant: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def utc_month(instant: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(instant), "month")
