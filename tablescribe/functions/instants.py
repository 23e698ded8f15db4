"""UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    date_from_unix_date,
    date_sub,
    left,
    length,
    lit,
    pmod,
    right,
    timestamp_micros,
    to_json,
    unix_micros,
    weekday,
    when,
)

from tablescribe.functions.expressions import integer_divide

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_HOUR_AND_MINUTE = "([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"T{_HOUR_AND_MINUTE}:[0-5][0-9](\.[0-9]{{1,6}})?"
    rf"(Z|[+-]{_HOUR_AND_MINUTE})\z"
)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_microseconds(duration)} microseconds"


def bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing the timestamp."""
    if width <= timedelta(0):
        raise ValueError("A bucket needs a positive width.")
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_microseconds(width)))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    midnight_micros = unix_micros(bucket_start(timestamp, DAY))
    return date_from_unix_date(
        integer_divide(midnight_micros, to_microseconds(DAY)).cast("int")
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing the timestamp's UTC date."""
    date = utc_date(timestamp)
    return date_sub(date, weekday(date))


def format_ingest_ts(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``."""
    # Use to_json because only Spark's file format serializers accept an explicit time zone.
    json_str = to_json(
        array(timestamp),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"},
    )
    return when(timestamp.isNotNull(), btrim(json_str, lit('["]')))


def parse_ingest_ts(timestamp_str: Column) -> Column:
    """Parse a full ISO 8601 timestamp with a time zone, returning null for any other string.

    A plain cast would accept a time-only string as today, and reject offsets beyond 18 hours.
    """
    wall_time = concat(
        left(timestamp_str, length(timestamp_str) - 6), lit("Z")
    ).try_cast("timestamp")
    offset_minutes = (
        right(timestamp_str, lit(6)).try_cast("interval hour to minute").cast("bigint")
    )
    utc_time = timestamp_micros(
        unix_micros(wall_time) - offset_minutes * to_microseconds(MINUTE)
    )
    timestamp = when(
        timestamp_str.endswith("Z"), timestamp_str.try_cast("timestamp")
    ).otherwise(utc_time)
    return when(timestamp_str.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)
