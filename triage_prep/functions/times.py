"""UTC timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return (_seconds_between(_epoch(), timestamp) * 10**6).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would use the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed between two ``timestamp_ntz`` values, rounded down."""
    return F.floor(_seconds_between(start, end) * 1000).cast("bigint")


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval second").cast("decimal(19, 6)")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
