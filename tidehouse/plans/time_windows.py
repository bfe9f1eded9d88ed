"""Time window aggregations over the readings stream that never drop late events."""

from __future__ import annotations

import operator
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidehouse.functions import aggregates as agg
from tidehouse.functions.days import day_and_hour_of
from tidehouse.functions.times import SECOND
from tidehouse.operators.readings import (
    ARRIVAL_ORDER,
    count_and_sum,
    has,
    with_reading_value,
)
from tidehouse.operators.sessions import SessionWindows
from tidehouse.operators.time_windows import TimeWindows, roll_up
from tidehouse.operators.window_feed import WindowFeed
from tidehouse.operators.window_rules import FiredWindows, EvaluatedTimeWindows
from tidehouse.plans.workspace import Workspace
from tidehouse.streaming.wall_clock import ProcessingTimeWindows, with_processing_time

GRAINS = {
    "5s": 5 * SECOND,
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}


def arrival_tumbling_window(
    spark: SparkSession, data_dir: str, size: timedelta = 10 * SECOND
) -> DataFrame:
    """Count and sum all readings in arrival-time tumbling windows."""
    return _summarize(
        spark, data_dir, TimeWindows("arrival_time", size, count_and_sum())
    )


def arrival_sliding_window(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = 10 * SECOND,
    slide: timedelta = 2 * SECOND,
) -> DataFrame:
    """Count and sum all readings in arrival-time sliding windows."""
    return _summarize(
        spark, data_dir, TimeWindows("arrival_time", size, count_and_sum(), slide=slide)
    )


def arrival_session_window(
    spark: SparkSession, data_dir: str, gap: timedelta = 10 * SECOND
) -> DataFrame:
    """Count and sum all readings in arrival-time sessions, which close after inactivity longer than ``gap``."""
    return _summarize(
        spark, data_dir, SessionWindows("arrival_time", gap, count_and_sum())
    )


def keyed_tumbling_window(
    spark: SparkSession, data_dir: str, size: timedelta = 5 * SECOND
) -> DataFrame:
    """Count and sum each source's readings in event-time tumbling windows."""
    windows = TimeWindows(
        "event_time", size, count_and_sum(), ["source_id"], period_of=day_and_hour_of
    )
    return _summarize(spark, data_dir, windows)


def keyed_sliding_window(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = 10 * SECOND,
    slide: timedelta = 2 * SECOND,
) -> DataFrame:
    """Compute the count, sum and maximum of each source's readings in event-time sliding windows."""
    aggregates = {**count_and_sum(), "reading_max": agg.maximum("value")}
    windows = TimeWindows(
        "event_time", size, aggregates, ["source_id"], slide, day_and_hour_of
    )
    return _summarize(spark, data_dir, windows)


def keyed_session_window(
    spark: SparkSession, data_dir: str, gap: timedelta = 10 * SECOND
) -> DataFrame:
    """Count and sum each source's readings in event-time sessions, merging sessions bridged by a late event."""
    windows = SessionWindows(
        "event_time", gap, count_and_sum(), ["source_id"], day_and_hour_of
    )
    return _summarize(spark, data_dir, windows)


def finished_window_feed(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = 10 * SECOND,
    slide: timedelta = 2 * SECOND,
    gap: timedelta = 10 * SECOND,
) -> DataFrame:
    """Append each source's sliding and session windows to a table as arrival time passes the window end."""
    workspace = Workspace(spark, data_dir)
    events = with_reading_value(
        workspace.export("number_events").select("source_id", *ARRIVAL_ORDER, "reading")
    )
    feed = WindowFeed(count_and_sum(), size, slide, gap, ARRIVAL_ORDER, ["source_id"])
    return workspace.replay(
        events, feed, has("source_id"), table=workspace.table("finished_windows")
    )


def keyed_window_elements(
    spark: SparkSession, data_dir: str, size: timedelta = 10 * SECOND
) -> DataFrame:
    """For each source and window, concatenate the readings in event-time order and compute their median."""

    def evaluate(windows: FiredWindows) -> DataFrame:
        summary_df = windows.join_texts("reading", ",").join(
            windows.median("value"), list(windows.window)
        )
        return summary_df.withColumnsRenamed(
            {"joined": "readings", "median": "reading_median"}
        )

    return _apply_rules(spark, data_dir, size, evaluate)


def _select_above_mean(windows: FiredWindows) -> DataFrame:
    totals_df = windows.aggregate(
        count("*").alias("event_count"), F.sum("value").alias("reading_sum")
    )
    above_mean_df = windows.with_results(windows.events, totals_df).filter(
        "value * event_count > reading_sum"
    )
    element_columns = [
        col("event_no").alias("element_no"),
        col("value").alias("reading_value"),
    ]
    return above_mean_df.select("event_id", *windows.window, *element_columns)


def time_window_rules(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = 5 * SECOND,
    combine: Callable[[Column, Column], Column] = operator.add,
    rule: Callable[[FiredWindows], DataFrame] = _select_above_mean,
) -> DataFrame:
    """Apply ``rule`` per source and window, and attach the result of reducing the window's readings with ``combine``.

    By default, return the readings above the window mean, each with the window sum.
    """

    def evaluate(windows: FiredWindows) -> DataFrame:
        return windows.with_results(
            rule(windows), windows.reduce(col("value").cast("bigint"), combine)
        )

    return _apply_rules(spark, data_dir, size, evaluate)


def wall_clock_windows(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = SECOND / 2,
    slide: timedelta = SECOND / 10,
    gap: timedelta = 2 * SECOND,
) -> DataFrame:
    """Count and sum the readings in processing-time tumbling, sliding and session windows.

    The windows are short because days of recorded events are replayed as fast as the job can process them.
    """
    workspace = Workspace(spark, data_dir)
    events = (
        with_reading_value(workspace.export("number_events"))
        .filter(has())
        .select(*ARRIVAL_ORDER, "value")
    )
    timestamped_events = with_processing_time(
        workspace.stream_in_order(events, ARRIVAL_ORDER, min_batches=4)
    )
    return workspace.summarize(
        timestamped_events, ProcessingTimeWindows(count_and_sum(), size, slide, gap)
    )


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup table of reading statistics at 5-second, minute, hour and day grains of event time."""
    workspace = Workspace(spark, data_dir)
    aggregates = {
        **count_and_sum(),
        "reading_min": agg.minimum("value"),
        "reading_max": agg.maximum("value"),
    }
    events = with_reading_value(workspace.export("number_events")).filter(has())
    rollup_df = roll_up(
        TimeWindows("event_time", GRAINS["5s"], aggregates).over(events),
        GRAINS,
        aggregates,
    )
    rollup_df = rollup_df.withColumn(
        "reading_mean", col("reading_sum") / col("event_count")
    )
    return (
        workspace.table("reading_rollup")
        .recreate(rollup_df, ["grain"])
        .read()
        .select(*rollup_df.columns)
    )


def _summarize(
    spark: SparkSession, data_dir: str, windows: TimeWindows | SessionWindows
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    events = with_reading_value(workspace.stream("number_events")).filter(
        has(windows.time, *windows.keys)
    )
    return workspace.summarize(
        events.select(*windows.keys, windows.time, "value"), windows
    )


def _apply_rules(
    spark: SparkSession,
    data_dir: str,
    size: timedelta,
    evaluate: Callable[[FiredWindows], DataFrame],
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    events = (
        with_reading_value(workspace.stream("number_events"))
        .filter(has("event_time", "source_id"))
        .drop("arrival_time")
    )
    return workspace.apply_rules(
        events,
        EvaluatedTimeWindows("event_time", size, evaluate, ["event_id"], ["source_id"]),
    )
