"""Column expressions for transaction timestamps. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    lit,
    octet_length,
    pmod,
    rlike,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# Terminals send day-first timestamps with no time zone, e.g. 31-01-2024 23:05:09. Only the year must be zero-padded.
_TIMESTAMP_REGEX = (
    r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)
_FORMAT_WITH_ZONE = "d-M-yyyy H:m:sX"
_PADDED_LENGTH = 19


def parse_time(text: Column | str) -> Column:
    """Parse a day-first string as a timestamp, returning null if it is not a valid date and time.

    Nearly all values are fully zero-padded. Those are reordered and cast, which is much faster than pattern parsing.
    """
    year, month, day, time_part = (
        substring(text, *span) for span in ((7, 4), (3, 4), (1, 2), (11, 9))
    )
    fast_path_ts = concat(year, month, day, time_part, lit("Z")).try_cast(
        "timestamp_ltz"
    )
    fallback_ts = try_to_timestamp(concat(text, lit("Z")), lit(_FORMAT_WITH_ZONE))
    parsed_ts = when(octet_length(text) == _PADDED_LENGTH, fast_path_ts).otherwise(
        fallback_ts
    )
    return when(rlike(text, lit(_TIMESTAMP_REGEX)), parsed_ts)


def format_time(instant: Column | str) -> Column:
    """Format a timestamp as a zero-padded, day-first string that round-trips through ``parse_time``."""
    date = utc_date(instant)
    seconds = unix_seconds(instant)
    minute = floor(pmod(seconds, lit(HOUR)) / MINUTE)
    fields = [
        dayofmonth(date),
        F.month(date),
        F.year(date),
        utc_hour(instant),
        minute,
        pmod(seconds, MINUTE),
    ]
    return when(
        seconds.isNotNull(), format_string("%02d-%02d-%04d %02d:%02d:%02d", *fields)
    )


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / period_seconds)


def period_start(instant: Column | str, period_seconds: int) -> Column:
    """Floor the timestamp to a multiple of ``period_seconds`` since the Unix epoch."""
    return timestamp_seconds(period_number(instant, period_seconds) * period_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the timestamp's UTC year and month as a string, such as ``2024-02``."""
    return substring(utc_date(instant).cast("string"), 1, 7)


def utc_hour(instant: Column | str) -> Column:
    """Return the timestamp's UTC hour of day, from 0 to 23."""
    return pmod(period_number(instant, HOUR), 24).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)
