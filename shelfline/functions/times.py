"""Date and time helpers for ``TIMESTAMP_NTZ`` values in UTC. Results are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, trunc, unix_millis, window

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal in UTC. Naive datetimes are assumed to be UTC."""
    naive_utc = (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def seconds(num_seconds: int) -> Column:
    """Return an interval literal of ``num_seconds`` seconds."""
    return expr(f"INTERVAL {num_seconds} SECONDS")


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window for ``timestamp``. Spark allows one per ``select``."""
    return window(timestamp, f"{period_seconds} seconds")["start"]


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def to_seconds(duration: Column) -> Column:
    """Convert an interval to an exact decimal number of seconds."""
    return duration.cast("decimal(18, 6)")


def to_epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch, rounded down."""
    return floor(to_seconds(timestamp - expr(_EPOCH)) * 1000).cast("long")


def from_epoch_millis(millis: Column) -> Column:
    return expr(_EPOCH) + millis * expr("INTERVAL 1 MILLISECOND")


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to the UTC ``TIMESTAMP_NTZ`` used in the logs, at millisecond precision."""
    return from_epoch_millis(unix_millis(timestamp))
