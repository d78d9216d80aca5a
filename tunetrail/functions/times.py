"""Parsing of ``played_at`` strings and calendar bucketing of timestamps.

All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    lit,
    next_day,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 with seconds, up to six fractional digits and a time zone. The cast rejects invalid dates.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def instant_of(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with seconds and a time zone, returning null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def timestamp_text_sort_key(text: Column) -> Column:
    """Return a compact integer key that orders valid timestamp strings of the same instant lexicographically.

    Such strings differ first in their local time, which is determined by the UTC offset. After that, an offset sign
    sorts before another fractional digit, which sorts before ``Z``.
    """
    length = F.length(text)
    is_negative = substring(text, -6, 1) == "-"
    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset_key = (
        when(is_negative, 1 - 128 * offset_minutes).otherwise(128 * offset_minutes)
        + 2 * length
    )
    return when(text.endswith("Z"), 127 - length).otherwise(offset_key)


def extract_local_hour(text: Column | str) -> Column:
    """Extract the local hour from a valid timestamp string, ignoring its UTC offset."""
    return substring(text, 12, 2).try_cast("int")


def extract_local_date(text: Column | str) -> Column:
    """Extract the local date from a valid timestamp string, ignoring its UTC offset."""
    return substring(text, 1, 10).try_cast("date")


def shift_hour(hour: Column, offset: int) -> Column:
    """Shift an hour of the day by a fixed offset, wrapping at midnight."""
    return pmod(hour + offset, lit(24))


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods from the Unix epoch to a timestamp, negative before 1970."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def period_start(period: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period numbered by :func:`period_index`."""
    return timestamp_micros(period * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return date_sub(next_day(utc_date(timestamp), "Monday"), 7)


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the number of whole units between two timestamps."""
    return call_function("div", micros_between(start, end), lit(to_micros(unit)))


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC, and ``None`` means the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime | None) -> Column:
    return lit(as_utc(dt).isoformat()).cast("timestamp_ltz")
