"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# An ISO-8601 instant. Group 1 captures the fractional seconds, group 2 the UTC offset.
ISO_INSTANT_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.(\d{1,9}))?(Z|[+-]\d\d:\d\d)\z"
)


def parse_instant(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp with a UTC offset, truncating to microseconds. Return null if invalid."""
    return when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def floor_time(time: Column | str, bucket_micros: Column | int) -> Column:
    """Round ``time`` down to the start of its bucket. Buckets span ``bucket_micros`` and align to UTC midnight."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, bucket_micros))


def time_bucket_index(time: Column | str, bucket_micros: int) -> Column:
    """Return the index of the ``floor_time`` bucket, counted from the epoch."""
    return call_function(
        "div", unix_micros(floor_time(time, bucket_micros)), lit(bucket_micros)
    )


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / (DAY // SECOND)).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_micros(time), DAY) / HOUR).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_micros(time: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(time) + micros)


def iso_text(time: Column | str) -> Column:
    """Format a timestamp in the ISO-8601 wire format, such as ``2024-01-31T09:00:00.000000+00:00``."""

    def format_field(unit: int, period: int, width: int) -> Column:
        return lpad(
            floor(pmod(unix_micros(time), period) / unit).cast("string"), width, "0"
        )

    hms = concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    return concat(
        utc_date(time).cast("string"),
        lit("T"),
        hms,
        lit("."),
        format_field(1, SECOND, 6),
        lit("+00:00"),
    )
