"""Tumbling and sliding count-based windows, per key or over the whole stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tidehouse.operators.ordered import OrderedOperator, BatchResult
from tidehouse.operators.running import key_total, sum_before, with_running_aggregates
from tidehouse.operators.window_rules import FiredWindows
from tidehouse.session import Materializer


class CountWindows(OrderedOperator):
    """Fires a window over a key's last ``size`` events after every ``slide`` events for that key.

    Omitting ``slide`` gives tumbling windows. The first sliding windows contain fewer than
    ``size`` events, and incomplete windows are not flushed at the end of input. A window is
    identified by its keys and ``window_no``. Both ``window_no`` and ``event_no`` start at 1 per key.
    """

    def __init__(
        self,
        size: int,
        evaluate: Callable[[FiredWindows], DataFrame],
        order: Sequence[str],
        keys: Sequence[str] = (),
        slide: int | None = None,
    ) -> None:
        self.size = size
        self.slide = size if slide is None else slide
        self.evaluate = evaluate
        self.order = order
        self.keys = keys
        if min(self.size, self.slide) < 1:
            raise ValueError("size and slide must be at least 1")

    @property
    def independent_keys(self) -> Sequence[str]:
        return self.keys

    def step(
        self, events: DataFrame, state: DataFrame | None, cache: Materializer
    ) -> BatchResult:
        numbered_df = cache(self._number(events, state))
        fired_windows = FiredWindows(
            self._assign(numbered_df, events.columns), [*self.keys, "window_no"]
        )
        return BatchResult(
            self.evaluate(fired_windows),
            self._still_needed(numbered_df, events.columns),
        )

    def _number(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        """Add ``event_no`` and the key's event count before (``_done``) and after (``_seen``) this batch.

        Each key's first event in the state is weighted by its event number, so a running sum of
        weights continues the numbering without joining on a potentially hot key.
        """
        weight = col("_weight")
        weighted_df = events.withColumns(
            {"_weight": lit(1).cast("bigint"), "_fresh": lit(True)}
        )
        aggregates = {"event_no": sum_before(weight), "_seen": key_total(weight)}
        if state is None:
            counted_df = with_running_aggregates(
                weighted_df, aggregates, self.order, self.keys
            ).withColumn("_done", lit(0))
        else:
            weighted_df = weighted_df.unionByName(
                state.withColumn("_fresh", lit(False))
            )
            aggregates["_done"] = key_total(when(col("_fresh"), 0).otherwise(weight))
            counted_df = with_running_aggregates(
                weighted_df, aggregates, ["_fresh", *self.order], self.keys
            )
        return counted_df.withColumn("event_no", col("event_no") + weight).drop(
            "_weight", "_fresh"
        )

    def _assign(self, numbered_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Assign events to the windows that fire in this batch, returning one row per event and window."""
        first_window = self._firings(greatest(col("event_no") - 1, col("_done"))) + 1
        last_window = self._firings(
            least(col("event_no") + (self.size - 1), col("_seen"))
        )
        window_no = (
            explode(sequence(first_window, last_window))
            if self.slide < self.size
            else first_window
        )
        return numbered_df.filter(first_window <= last_window).select(
            *columns, "event_no", window_no.alias("window_no")
        )

    def _still_needed(
        self, numbered_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return the new state: the events in each key's next window, or else its last event to preserve the count."""
        event_count = col("_seen")
        event_no = col("event_no")
        next_window_start = (self._firings(event_count) + 1) * self.slide - (
            self.size - 1
        )
        first_retained = greatest(least(next_window_start, event_count), lit(1))
        weight = when(event_no == first_retained, event_no).otherwise(1)
        return numbered_df.filter(event_no >= first_retained).select(
            *columns, weight.alias("_weight")
        )

    def _firings(self, event_count: Column) -> Column:
        return call_function("div", event_count, lit(self.slide))
