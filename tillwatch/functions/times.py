"""Timestamp expressions that use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    unix_micros,
    unix_seconds,
    when,
)

_DATE_AND_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:[.,]\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def round_down(value: Column, step: int) -> Column:
    """Round an integer value down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the fixed-width bucket containing the timestamp, in epoch microseconds."""
    return round_down(unix_micros(timestamp), to_micros(width))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp to match the producer: ISO-8601 in UTC, with six fractional digits unless all are zero."""
    formatted = date_format(
        to_utc_timestamp_ntz(timestamp), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    )
    return replace(formatted, lit(".000000"), lit(""))


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset. Return null for invalid input.

    Fractional seconds may use a point or a comma. A plain cast is too lenient: it accepts date-only values,
    surrounding whitespace and time zone names.
    """
    normalised = (
        when(
            text.rlike(
                rf"\A{_DATE_AND_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_AND_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_DATE_AND_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            regexp_replace(text, _DATE_AND_MINUTE_PATTERN, "$0:00"),
        )
        .when(text.rlike(rf"\A{_DATE_AND_MINUTE_PATTERN}\z"), concat(text, lit(":00Z")))
    )
    return replace(normalised, lit(","), lit(".")).try_cast("timestamp")
