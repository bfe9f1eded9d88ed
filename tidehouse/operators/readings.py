"""Helpers for the readings stream, in which many sources send integers as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidehouse.functions import aggregates as agg
from tidehouse.functions.logic import all_of
from tidehouse.functions.text import parse_integer
from tidehouse.operators.window_rules import FiredWindows

READING_EVENT_SCHEMA = "event_id bigint, source_id bigint, event_time timestamp_ntz, arrival_time timestamp_ntz, reading string"
ARRIVAL_ORDER = ("arrival_time", "event_id")


def with_reading_value(events: DataFrame) -> DataFrame:
    """Add ``value``, the reading parsed as a 32-bit integer, or null if it is invalid."""
    return events.withColumn("value", parse_integer(col("reading")))


def has(*columns: str) -> Column:
    """Check that an event has a valid reading and that all of ``columns`` are non-null."""
    return all_of(col(name).isNotNull() for name in ("value", *columns))


def count_and_sum() -> dict[str, agg.Aggregate]:
    """Return aggregates for the event count and the sum of readings."""
    return {"event_count": agg.count(), "reading_sum": agg.total("value")}


def totals(windows: FiredWindows) -> DataFrame:
    """Return the first and last event ID and the sum of readings for each count window."""
    return windows.aggregate(
        windows.first("event_id").alias("first_event_id"),
        windows.last("event_id").alias("last_event_id"),
        F.sum("value").alias("reading_sum"),
    )
