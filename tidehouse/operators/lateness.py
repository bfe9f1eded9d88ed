"""Late event detection without a global sort.

A window is closed by the first event to arrive with an event time at or after the window end plus
the watermark delay. An event is late if and only if it arrives after its window's *closing event*.
Finding the closing events takes one aggregation over the events and a little work on one row per
window. Events are then joined to that lookup, so they are neither globally sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tidehouse.functions.aggregates import (
    Aggregates,
    maximum,
    event_agg_exprs,
    merge_agg_exprs,
)
from tidehouse.functions.times import MICROSECOND, SECOND, epoch, micros_between
from tidehouse.operators.ordered import OrderedOperator, BatchResult
from tidehouse.operators.running import min_before, with_sparse_running_aggregates
from tidehouse.operators.skew import Lookup
from tidehouse.operators.time_windows import WINDOW_BOUNDS, with_window
from tidehouse.operators.watermarks import EventClock
from tidehouse.session import Materializer


def flag_late_events(
    events: DataFrame, clock: EventClock, size: timedelta, materialize: Materializer
) -> DataFrame:
    """Add each event's tumbling window and a ``late`` flag. ``materialize`` caches the closing event lookup."""
    windowed = with_window(events, clock.time, size)
    close_lookup = _build_window_close_lookup(
        windowed, clock, size, {"_closing": clock.delay}, materialize
    )
    return (
        close_lookup.attach(windowed, clock.order)
        .withColumn("late", _arrived_after("_closing", clock))
        .drop("_closing")
    )


def sweep_delays(
    events: DataFrame,
    clock: EventClock,
    size: timedelta,
    delay_seconds: Sequence[int],
    materialize: Materializer,
) -> DataFrame:
    """Count the dropped events and affected windows for each candidate watermark delay.

    All candidates share the same two passes over the events. ``materialize`` caches the closing event lookup.
    """
    delays = {
        f"_under_{index}": seconds * SECOND
        for index, seconds in enumerate(delay_seconds)
    }
    windowed = with_window(events, clock.time, size)
    joined = _build_window_close_lookup(
        windowed, clock, size, delays, materialize
    ).attach(windowed, clock.order)
    per_window = joined.groupBy("window_end").agg(
        count("*").alias("events"),
        *(count_if(_arrived_after(name, clock)).alias(name) for name in delays),
    )
    delay_stats = [
        struct(
            lit(delay // SECOND).alias("delay_seconds"),
            coalesce(F.sum("events"), lit(0)).alias("event_count"),
            coalesce(F.sum(name), lit(0)).alias("dropped_events"),
            count_if(col(name) > 0).alias("affected_windows"),
        )
        for name, delay in delays.items()
    ]
    return per_window.agg(array(*delay_stats).alias("outcomes")).select(
        inline("outcomes")
    )


@dataclass(frozen=True)
class EventTimeWindows(OrderedOperator):
    """Tumbling windows that are emitted once, when the watermark reaches their end.

    Late events are dropped. The output contains the keys, the window bounds, the aggregates,
    ``closed_at`` (the arrival time of the closing event) and the ``watermark`` just after that
    event. The last two are null for windows flushed at the end of input. All keys share one
    watermark, and only open windows are kept in state.
    """

    clock: EventClock
    size: timedelta
    aggregates: Aggregates
    keys: Sequence[str] = ()

    @property
    def order(self) -> Sequence[str]:
        return self.clock.order

    def step(
        self, events: DataFrame, state: DataFrame | None, materialize: Materializer
    ) -> BatchResult:
        clock = self.clock
        group_cols = [*self.keys, *WINDOW_BOUNDS]
        closing_event = col("_closing")
        aggregates = {**self.aggregates, "_latest": maximum(clock.time)}
        close_cols = {
            "closed_at": closing_event[clock.order[0]],
            "watermark": closing_event["_time"] - clock.delay,
        }

        windowed = with_window(events, clock.time, self.size)
        if state is not None:
            # The window with the maximum event time is always open, so the watermark can be derived from state.
            watermark = state.agg(F.max("_latest") - clock.delay).scalar()
            windowed = windowed.filter(
                coalesce(col("window_end") > watermark, lit(True))
            )
        close_lookup = _build_window_close_lookup(
            windowed, clock, self.size, {"_closing": clock.delay}, materialize, state
        )

        on_time = close_lookup.attach(windowed, clock.order).filter(
            ~_arrived_after("_closing", clock)
        )
        windows = (
            on_time.withColumns(close_cols)
            .groupBy(*group_cols, *close_cols)
            .agg(*event_agg_exprs(aggregates))
        )
        if state is not None:
            prior_windows = (
                close_lookup.attach(state, group_cols)
                .withColumns(close_cols)
                .drop("_closing")
            )
            windows = (
                windows.unionByName(prior_windows)
                .groupBy(*group_cols, *close_cols)
                .agg(*merge_agg_exprs(aggregates))
            )
        windows = materialize(windows)
        is_closed = col("watermark").isNotNull()
        return BatchResult(
            windows.filter(is_closed).select(
                *group_cols, *self.aggregates, *close_cols
            ),
            windows.filter(~is_closed).select(*group_cols, *aggregates),
        )

    def flush(self, state: DataFrame) -> DataFrame:
        null_timestamp = lit(None).cast(state.schema["window_end"].dataType)
        return state.drop("_latest").withColumns(
            {"closed_at": null_timestamp, "watermark": null_timestamp}
        )


def _build_window_close_lookup(
    windowed: DataFrame,
    clock: EventClock,
    size: timedelta,
    delays: Mapping[str, timedelta],
    materialize: Materializer,
    open_windows: DataFrame | None = None,
) -> Lookup:
    """Build a lookup by ``window_end`` with one column per delay holding the closing event, or null if there is none."""
    first_arrivals = materialize(
        _find_first_arrivals(windowed, clock, size, list(delays.values()))
    )
    if open_windows is not None:
        first_arrivals = first_arrivals.unionByName(
            open_windows.select("window_end").distinct(), allowMissingColumns=True
        )

    def build_sort_key(time: Column, deadline: str | None) -> Column:
        return struct(
            micros_between(time, epoch()).alias("age"),
            lit(deadline).cast("string").alias("deadline"),
        )

    # In descending event time, the arrivals preceding a deadline are exactly those that can close its window.
    deadlines = [
        build_sort_key(col("window_end") + delay, name)
        for name, delay in delays.items()
    ]
    timeline = first_arrivals.select(
        "*", inline(array(build_sort_key(col("arrival._time"), None), *deadlines))
    )
    running_min = {
        "closing": min_before(when(col("deadline").isNull(), col("arrival")))
    }
    with_closing = with_sparse_running_aggregates(
        timeline, running_min, ["age", "deadline"], size // MICROSECOND
    )
    closing_events = with_closing.groupBy("window_end").agg(
        *(
            F.min(when(col("deadline") == name, col("closing"))).alias(name)
            for name in delays
        )
    )
    return Lookup(materialize(closing_events), "window_end")


def _find_first_arrivals(
    windowed: DataFrame, clock: EventClock, size: timedelta, delays: Sequence[timedelta]
) -> DataFrame:
    """Return the first ``arrival`` between each pair of adjacent deadlines; no other event can close a window.

    Each delay puts one deadline (a window end plus the delay) in every window, at a fixed offset from its start.
    """
    offsets = sorted({delay % size for delay in delays})
    deadline_flags = [
        col(clock.time) >= col("window_start") + offset for offset in offsets
    ]
    first_arrivals = windowed.groupBy("window_end", *deadline_flags).agg(
        F.min(_arrival(clock)).alias("arrival")
    )
    return first_arrivals.select("window_end", "arrival")


def _arrival(clock: EventClock) -> Column:
    return struct(*clock.order, col(clock.time).alias("_time"))


def _arrived_after(closing_col: str, clock: EventClock) -> Column:
    return coalesce(_arrival(clock) > col(closing_col), lit(False))
