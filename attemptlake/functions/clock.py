"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format``, ``unix_micros`` and ``timestampdiff`` all convert a TIMESTAMP_NTZ
to an instant first, which shifts timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    overlay,
    regexp_replace,
    rpad,
    timestamp_micros,
    trunc,
    weekday,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The API's timestamp format. Fields may be unpadded, but fractional seconds are required.
_API_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}\z"
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def calendar_day(day: date) -> Column:
    """Return a date literal. ``lit`` uses the Julian calendar and rejects very early dates."""
    return expr(f"DATE '{day.isoformat()}'")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """True if the date column's value is in ``days``."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"{column} in ({literals})" if literals else "false")


def interval(duration: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, interval(MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def slot(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``. Buckets align with midnight."""
    return call_function(
        "div", timestamp - timestamp_ntz_literal(datetime.min), interval(width)
    )


def slot_start(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_ntz_literal(datetime.min) + interval(width) * index


def as_utc_timestamp(timestamp: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, for watermarks, which require an instant."""
    return timestamp_micros(
        micros_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp)
    )


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def parse_api_time(text: Column) -> Column:
    """Parse a timestamp in the API's format, returning null if it is malformed or invalid."""
    single_spaced = regexp_replace(text, r"\s+", " ")
    return when(text.rlike(_API_TIME_PATTERN), single_spaced.try_cast("timestamp_ntz"))


def format_api_time(timestamp: Column) -> Column:
    """Format a timestamp for the API, always with six fractional digits."""
    padded = rpad(timestamp.cast("string"), len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    return overlay(padded, lit("."), len("yyyy-MM-dd HH:mm:ss."))


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for anything else."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def format_day(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")
