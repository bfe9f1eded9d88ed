"""Watermark plans for the readings stream: event-time windows, late events and watermark delay tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidehouse.functions.times import SECOND
from tidehouse.loads import late_repair
from tidehouse.operators.delays import WatermarkDelayModel, compute_delay_quantiles
from tidehouse.operators.lateness import EventTimeWindows, sweep_delays
from tidehouse.operators.readings import (
    ARRIVAL_ORDER,
    count_and_sum,
    has,
    with_reading_value,
)
from tidehouse.operators.time_windows import WINDOW_BOUNDS
from tidehouse.operators.watermarks import (
    EventClock,
    PeriodicWatermarks,
    find_late_events,
    trace_watermark,
)
from tidehouse.plans.workspace import Workspace
from tidehouse.streaming.runs import BatchOutput
from tidehouse.streaming.watermarked import WatermarkedSums
from tidehouse.warehouse.folders import materialize

SIZE = 5 * SECOND
DELAY = 2 * SECOND


def event_time_window_sum(
    spark: SparkSession, data_dir: str, size: timedelta = SIZE, delay: timedelta = DELAY
) -> DataFrame:
    """Sum an out-of-order stream by window with a watermark ``delay``, dropping late events."""
    return _replay_event_time_windows(spark, data_dir, size, delay, ends=True).drop(
        "closed_at", "watermark"
    )


def monotonic_window_sum(
    spark: SparkSession, data_dir: str, size: timedelta = SECOND
) -> DataFrame:
    """Sum readings by window with no watermark delay, assuming events arrive in order."""
    return event_time_window_sum(spark, data_dir, size, delay=timedelta(0))


def keyed_event_time_window_sum(
    spark: SparkSession, data_dir: str, size: timedelta = SIZE, delay: timedelta = DELAY
) -> DataFrame:
    """Sum readings by source and window under a global watermark, dropping exactly the late events."""
    windows = _replay_event_time_windows(
        spark, data_dir, size, delay, ends=True, keys=["source_id"]
    )
    return windows.drop("closed_at", "watermark")


def window_aggregate_with_context(
    spark: SparkSession, data_dir: str, size: timedelta = SIZE, delay: timedelta = DELAY
) -> DataFrame:
    """Return the mean of each closed window, with its close time and the watermark that closed it."""
    mean = (col("reading_sum") / col("event_count")).alias("reading_mean")
    windows = _replay_event_time_windows(spark, data_dir, size, delay, ends=False)
    return windows.select(*WINDOW_BOUNDS, "event_count", mean, "closed_at", "watermark")


def keyed_watermark_window(
    spark: SparkSession, data_dir: str, size: timedelta = SIZE, delay: timedelta = DELAY
) -> DataFrame:
    """Sum readings by source and window. Closed windows are evicted from state, so late events may be dropped."""
    workspace = Workspace(spark, data_dir)
    output = BatchOutput(workspace.folder / "output")
    job = WatermarkedSums(
        "event_time", "value", ["source_id"], size, delay, output, workspace.run
    )
    job.consume(
        with_reading_value(workspace.stream("number_events")).filter(
            has("source_id", "event_time")
        )
    )
    job.end_input()
    return output.read().withColumnRenamed("value_sum", "reading_sum")


def periodic_watermarks(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = SECOND,
    delay: timedelta = DELAY,
) -> DataFrame:
    """Emit one non-decreasing watermark per ``period`` of arrival time."""
    workspace = Workspace(spark, data_dir)
    events = workspace.export("number_events").select(*ARRIVAL_ORDER, "event_time")
    return workspace.replay(events, PeriodicWatermarks(_clock(delay), period))


def watermark_trace(
    spark: SparkSession, data_dir: str, delay: timedelta = DELAY
) -> DataFrame:
    """Return the watermark after each event, showing which events advanced it or arrived out of order."""
    trace = trace_watermark(
        Workspace(spark, data_dir).export("number_events"), _clock(delay)
    )
    return trace.select("event_id", "watermark", "advanced", "behind_us")


def late_events(
    spark: SparkSession, data_dir: str, size: timedelta = SIZE, delay: timedelta = DELAY
) -> DataFrame:
    """Return the events that arrived after their window closed, with their lateness."""
    late_df = find_late_events(
        _read_timed_events(Workspace(spark, data_dir)), _clock(delay), size
    )
    return late_df.select(
        "event_id", "source_id", "event_time", "window_end", "watermark", "missed_by_us"
    )


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = SIZE,
    delay_seconds: Sequence[int] = (0, 1, 2, 5, 10, 30, 60),
) -> DataFrame:
    """Count the recorded events that each candidate watermark delay would drop."""
    return sweep_delays(
        _read_timed_events(Workspace(spark, data_dir)),
        _clock(),
        size,
        delay_seconds,
        materialize,
    )


def late_event_repair(
    spark: SparkSession, data_dir: str, size: timedelta = SIZE, delay: timedelta = DELAY
) -> DataFrame:
    """Publish window sums of the on-time events, merge in the late events and return the repaired table."""
    workspace = Workspace(spark, data_dir)
    results = workspace.table("window_sums")
    side_output = workspace.folder / "late_events"
    late_repair.publish_on_time(
        _read_timed_events(workspace),
        _clock(delay),
        size,
        "value",
        results,
        side_output,
    )
    late_repair.repair(results, side_output.read(), "value")
    total = col("value_sum").alias("reading_sum")
    return results.read().select(
        "window_start", "event_count", total, "late_count", "action"
    )


def event_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of the lag between event time and arrival time."""
    events = Workspace(spark, data_dir).export("number_events")
    probabilities = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    hourly_df = compute_delay_quantiles(
        events, "event_time", "arrival_time", timedelta(hours=1), probabilities
    )
    return hourly_df.withColumnRenamed("window_start", "hour_start")


def learned_source_delays(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 11, 18)
) -> DataFrame:
    """Fit a watermark delay per source on arrivals before ``held_out_from`` and evaluate it on the holdout set."""
    workspace = Workspace(spark, data_dir)
    events = workspace.export("number_events")
    model = WatermarkDelayModel("source_id", "event_time", "arrival_time")
    is_held_out = col("arrival_time") >= lit(held_out_from.isoformat()).cast(
        "timestamp_ntz"
    )
    delays_table = workspace.table("source_waits").recreate(
        model.fit(events.filter(~is_held_out))
    )
    return model.evaluate(delays_table.read(), events.filter(is_held_out))


def _clock(delay: timedelta = timedelta(0)) -> EventClock:
    return EventClock("event_time", ARRIVAL_ORDER, delay)


def _read_timed_events(workspace: Workspace) -> DataFrame:
    return with_reading_value(workspace.export("number_events")).filter(
        has("event_time")
    )


def _replay_event_time_windows(
    spark: SparkSession,
    data_dir: str,
    size: timedelta,
    delay: timedelta,
    ends: bool,
    keys: Sequence[str] = (),
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    df = with_reading_value(
        workspace.export("number_events").select(
            *keys, *ARRIVAL_ORDER, "event_time", "reading"
        )
    )
    windows = EventTimeWindows(_clock(delay), size, count_and_sum(), keys)
    return workspace.replay(df, windows, has("event_time", *keys), ends)
