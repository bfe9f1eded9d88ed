"""Event-time processing with a per-event watermark.

A stream's *clock* is the maximum event time seen so far, and its *watermark* is the clock minus
an allowed delay. Spark's ``withWatermark`` advances the watermark between micro-batches, so which
events it drops depends on the batch boundaries. Here each event is checked against all earlier
arrivals, so replays are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tidehouse.functions.aggregates import (
    count,
    maximum,
    event_agg_exprs,
    merge_agg_exprs,
)
from tidehouse.functions.times import MICROSECOND, epoch, micros_between
from tidehouse.operators.ordered import OrderedOperator, BatchResult
from tidehouse.operators.running import (
    key_total,
    max_before,
    sum_before,
    with_running_aggregates,
    with_sparse_running_aggregates,
)
from tidehouse.operators.time_windows import with_window
from tidehouse.session import Materializer


@dataclass(frozen=True)
class EventClock:
    """Event-time settings for a stream. Events with a null event time are skipped.

    ``time`` names a timestamp column without a time zone. ``order`` lists the columns that define
    arrival order, starting with the arrival time. Use a zero ``delay`` for an in-order stream.
    """

    time: str
    order: Sequence[str]
    delay: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.delay < timedelta(0):
            raise ValueError("the allowed delay must not be negative")

    def read(self, events: DataFrame) -> DataFrame:
        """Add ``clock``, the maximum event time among earlier arrivals (null for the first event)."""
        timestamped = events.filter(col(self.time).isNotNull())
        return with_running_aggregates(
            timestamped, {"clock": max_before(col(self.time))}, self.order
        )


def trace_watermark(events: DataFrame, clock: EventClock) -> DataFrame:
    """Add the ``watermark`` after each event, an ``advanced`` flag and the event's lag behind the clock, ``behind_us``."""
    event_time = col(clock.time)
    previous_clock = col("clock")
    current_clock = greatest(event_time, previous_clock)
    return clock.read(events).select(
        *events.columns,
        (current_clock - clock.delay).alias("watermark"),
        (previous_clock.isNull() | (event_time > previous_clock)).alias("advanced"),
        micros_between(event_time, current_clock).alias("behind_us"),
    )


def find_late_events(
    events: DataFrame, clock: EventClock, size: timedelta
) -> DataFrame:
    """Return events that arrived after their tumbling window closed, with the ``watermark`` at arrival and ``missed_by_us``."""
    window_end = col("window_end")
    watermark = col("watermark")
    watermarked = with_window(clock.read(events), clock.time, size).withColumn(
        "watermark", col("clock") - clock.delay
    )
    return (
        watermarked.filter(window_end <= watermark)
        .withColumn("missed_by_us", micros_between(window_end, watermark))
        .drop("clock")
    )


@dataclass(frozen=True)
class PeriodicWatermarks(OrderedOperator):
    """Emit one watermark for each non-empty period of arrival time.

    The output has ``period_start``, ``event_count``, ``period_max`` (the period's maximum event
    time), the ``watermark`` at the end of the period and an ``advanced`` flag. A period is emitted
    when a later one begins or the input ends.
    """

    clock: EventClock
    period: timedelta

    @property
    def order(self) -> Sequence[str]:
        return self.clock.order

    def step(
        self, events: DataFrame, state: DataFrame | None, materialize: Materializer
    ) -> BatchResult:
        aggregates = {"event_count": count(), "period_max": maximum(self.clock.time)}
        timestamped = events.filter(col(self.clock.time).isNotNull())
        periods = with_window(timestamped, self.order[0], self.period).groupBy(
            "window_start"
        )
        periods = periods.agg(*event_agg_exprs(aggregates))
        if state is not None:
            periods = periods.unionByName(state.drop("clock")).groupBy("window_start")
            periods = periods.agg(*merge_agg_exprs(aggregates))

        running_aggregates = {
            "clock": max_before(col("period_max")),
            "_earlier": sum_before(lit(1)),
            "_all": key_total(lit(1)),
        }
        with_sort_key = periods.withColumn(
            "_micros", micros_between(epoch(), col("window_start"))
        )
        periods = with_sparse_running_aggregates(
            with_sort_key, running_aggregates, ["_micros"], self.period // MICROSECOND
        )
        if state is not None:
            saved_clock = state.agg(F.max("clock")).scalar()
            periods = periods.withColumn("clock", greatest(col("clock"), saved_clock))
        periods = materialize(periods)

        is_latest = col("_earlier") + 1 == col("_all")
        state_columns = ["window_start", *aggregates, "clock"]
        return BatchResult(
            self._report(periods.filter(~is_latest)),
            periods.filter(is_latest).select(*state_columns),
        )

    def flush(self, state: DataFrame) -> DataFrame:
        return self._report(state)

    def _report(self, periods: DataFrame) -> DataFrame:
        period_max = col("period_max")
        previous_clock = col("clock")
        return periods.select(
            col("window_start").alias("period_start"),
            "event_count",
            "period_max",
            (greatest(period_max, previous_clock) - self.clock.delay).alias(
                "watermark"
            ),
            (previous_clock.isNull() | (period_max > previous_clock)).alias("advanced"),
        )
