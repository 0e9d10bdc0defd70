"""Parsing, formatting and arithmetic for UTC timestamps with microsecond precision."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    left,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# Regex parts of an ISO-8601 timestamp. Spark's cast alone would also accept "2024", padding and time zone names.
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"

# Epoch values above this threshold are interpreted as milliseconds, all others as seconds.
_MAX_EPOCH_SECONDS = 20_000_000_000
# Inclusive range of epoch microseconds for years 1 to 9999.
_EPOCH_MICROS_RANGE = (-62_135_596_800_000_000, 253_402_300_799_999_999)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def start_of_utc_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction]`` with a zone offset. Return null for other formats or invalid times."""
    return when(text.rlike(rf"\A{_DATE}T{_TIME}{_ZONE}\z"), text.try_cast("timestamp"))


def parse_timestamp_lenient(text: Column) -> Column:
    """Like :func:`parse_timestamp`, but also accept a space separator, a missing offset (UTC) or a date only."""
    with_offset = (
        when(text.rlike(rf"\A{_DATE}[T ]{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE}[T ]{_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def parse_epoch(text: Column) -> Column:
    """Parse a numeric string as epoch seconds or milliseconds. Return null outside years 1 to 9999."""
    epoch = text.try_cast("decimal(30,14)")
    micros = floor(
        when(epoch > _MAX_EPOCH_SECONDS, epoch * 1_000).otherwise(epoch * 1_000_000)
    )
    return when(
        micros.between(*_EPOCH_MICROS_RANGE), timestamp_micros(micros.try_cast("long"))
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, using the fewest fractional digits (0, 3 or 6) that lose no precision."""
    # date_format would apply the session time zone; casting timestamp_ntz to string does no conversion.
    truncated = _floor_micros(timestamp, timedelta(seconds=1))
    utc_text = timestamp_add(
        "MICROSECOND", truncated, lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")
    micros = unix_micros(timestamp) - truncated
    width = (
        when(micros == 0, 0)
        .when(micros % 1_000 == 0, len(".123"))
        .otherwise(len(".123456"))
    )
    fraction = left(concat(lit("."), lpad(micros.cast("string"), 6, "0")), width)
    return concat(replace(utc_text, lit(" "), lit("T")), fraction, lit("Z"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration. Unlike adding a day interval, this is unaffected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(_floor_micros(timestamp, timedelta(hours=1)))


def utc_day(timestamp: Column | str) -> Column:
    day = timedelta(days=1)
    return date_from_unix_date(
        (_floor_micros(timestamp, day) / to_micros(day)).cast("int")
    )


def _floor_micros(timestamp: Column | str, interval: timedelta) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(to_micros(interval)))
