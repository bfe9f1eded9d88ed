"""Publish on-time window aggregates and correct them afterwards with late-arriving events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tidehouse.functions.days import day_of
from tidehouse.operators.lateness import flag_late_events
from tidehouse.operators.watermarks import EventClock
from tidehouse.session import caching
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.table import Table


def publish_on_time(
    events: DataFrame,
    clock: EventClock,
    window_size: timedelta,
    value_column: str,
    results: Table,
    side_output: Folder,
) -> None:
    """Write the per-window count and sum of on-time events to ``results``, and late events to ``side_output``.

    Both outputs must come from the same run, so ``side_output`` must not exist yet. It is written
    last, so an interrupted run can be retried.
    """
    if side_output.exists():
        raise FileExistsError(
            f"{side_output.path} holds the late events of an earlier publication"
        )
    with caching() as cache:
        flagged_df = flag_late_events(events, clock, window_size, cache)
        zero = lit(0).cast("bigint")
        windows_df = _group_by_window(flagged_df.filter(~col("late"))).agg(
            count("*").alias("event_count"),
            F.sum(value_column).alias("value_sum"),
            zero.alias("late_count"),
            F.sum(col(value_column) * 0).alias("late_sum"),
            lit("kept").alias("action"),
        )
        results.recreate(windows_df, ["day"])
        side_output.create(flagged_df.filter("late").drop("late"))


def repair(results: Table, late_events: DataFrame, value_column: str) -> None:
    """Upsert late events into the windows from ``publish_on_time``, rewriting only the affected day partitions.

    ``late_events`` must contain all late events of a window. Each window stores its late count and
    sum separately, and a repair replaces them rather than adding to them, so it is idempotent.
    """
    with caching() as cache:
        late_df = cache(
            _group_by_window(late_events).agg(
                count("*").alias("new_count"), F.sum(value_column).alias("new_sum")
            )
        )
        existing_df = results.read_partitions(results.partitions_named_by(late_df))

        late_count = coalesce("new_count", "late_count")
        late_sum = coalesce("new_sum", "late_sum")
        on_time_count = coalesce(col("event_count") - col("late_count"), lit(0))
        on_time_sum = coalesce(col("value_sum") - col("late_sum"), lit(0))
        action = (
            when(late_count == 0, "kept")
            .when(on_time_count == 0, "inserted")
            .otherwise("updated")
        )
        repaired_df = existing_df.join(late_df, ["window_start", "day"], "full").select(
            "window_start",
            (on_time_count + late_count).alias("event_count"),
            (on_time_sum + late_sum).alias("value_sum"),
            late_count.alias("late_count"),
            late_sum.alias("late_sum"),
            action.alias("action"),
            "day",
        )
        results.switch(results.stage(repaired_df))


def _group_by_window(events: DataFrame) -> GroupedData:
    return events.groupBy("window_start", day_of(col("window_start")).alias("day"))
