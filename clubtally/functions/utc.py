"""UTC date and timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros` since the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(interval_micros)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight = floor_timestamp(timestamp, MICROS_PER_DAY)
    return date_from_unix_date((unix_seconds(midnight) / 86_400).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_micros(unix_date(day) * lit(MICROS_PER_DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def is_late(event_time: Column | str) -> Column:
    """Check whether `received_at` is more than 24 hours after the event time."""
    return micros_between(event_time, "received_at") > MICROS_PER_DAY
