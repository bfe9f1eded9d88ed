"""Processing-time sliding and session windows, each emitted once with its final result when it closes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidehouse.functions.aggregates import Aggregates
from tidehouse.functions.times import epoch, micros_between
from tidehouse.operators.ordered import OrderedOperator, BatchResult
from tidehouse.operators.running import min_before, with_running_aggregates
from tidehouse.operators.sessions import SessionWindows
from tidehouse.operators.summaries import PERIOD
from tidehouse.operators.time_windows import TimeWindows
from tidehouse.operators.window_kinds import KIND_COLUMN, CombinedWindows
from tidehouse.session import Materializer


@dataclass(frozen=True)
class WindowFeed(OrderedOperator):
    """Per-key sliding and session windows over arrival time, the first column of ``order``.

    All keys share one clock, so windows of idle keys also fire. A sliding window fires on the first arrival at or
    after its end, and a session on the first arrival strictly after its end. That arrival time is output as
    ``fired_at``. Only open windows are kept in state, and they are not flushed at the end of input.
    """

    aggregates: Aggregates
    size: timedelta
    slide: timedelta
    gap: timedelta
    order: Sequence[str]
    keys: Sequence[str] = ()

    def step(
        self, events: DataFrame, state: DataFrame | None, materialize: Materializer
    ) -> BatchResult:
        time_column = self.order[0]
        combined_windows = CombinedWindows(
            sliding=TimeWindows(
                time_column, self.size, self.aggregates, self.keys, self.slide
            ),
            session=SessionWindows(time_column, self.gap, self.aggregates, self.keys),
        )
        windows = combined_windows.summarize(events)
        if state is not None:
            windows = combined_windows.merge(materialize(windows).unionByName(state))

        # In reverse time order, the arrivals preceding a window are exactly those that can fire it.
        trigger_sort_key = micros_between(col("window_end"), epoch()) - (
            col(KIND_COLUMN) == "session"
        ).cast("int")
        arrivals = events.select(
            col(time_column).alias("_arrival"),
            micros_between(col(time_column), epoch()).alias("_age"),
        )
        timeline = materialize(
            windows.withColumn("_age", trigger_sort_key).unionByName(
                arrivals.distinct(), allowMissingColumns=True
            )
        )
        with_fired_at = with_running_aggregates(
            timeline,
            {"fired_at": min_before(col("_arrival"))},
            ["_age", KIND_COLUMN, *self.keys],
        )
        window_results = materialize(
            with_fired_at.filter(col(KIND_COLUMN).isNotNull()).select(
                *windows.columns, "fired_at"
            )
        )
        has_fired = col("fired_at").isNotNull()
        return BatchResult(
            window_results.filter(has_fired).drop(PERIOD),
            window_results.filter(~has_fired).drop("fired_at"),
        )
