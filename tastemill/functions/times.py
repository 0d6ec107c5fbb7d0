"""Helpers for ``timestamp_ntz`` columns, which are interpreted as UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    make_dt_interval,
    unix_micros,
)

SECONDS_PER_DAY = 86_400


def timestamp_literal(iso_text: str) -> Column:
    return lit(iso_text).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a zoned timestamp to UTC. Using the offset from the epoch avoids the ambiguous hour when DST ends."""
    epoch_seconds = unix_micros(timestamp).cast("decimal(19,0)") / 1_000_000
    return timestamp_literal("1970-01-01") + make_dt_interval(secs=epoch_seconds)


def utc_now() -> Column:
    return to_utc(current_timestamp())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(24,6)").cast("double")


def received_day() -> Column:
    """Return the date on which the topic received a message."""
    return col("received_at").cast("date").alias("received_day")
