"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)


def epoch() -> Column:
    """Return the Unix epoch, 1970-01-01 00:00:00, as a TIMESTAMP_NTZ."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def from_epoch(offset: Column, unit: timedelta = SECOND) -> Column:
    """Return the TIMESTAMP_NTZ that is ``offset`` units after the epoch."""
    return epoch() + lit(unit) * offset


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", end - start, lit(MICROSECOND))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC."""
    return from_epoch(unix_micros(instant), MICROSECOND)


def ntz_to_instant(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to an instant, interpreting it as UTC."""
    return timestamp_micros(micros_between(epoch(), timestamp))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{duration // MICROSECOND} microseconds"
