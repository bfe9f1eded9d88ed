"""Apply custom window functions to the ordered elements of count or time windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    call_function,
    col,
    collect_list,
    inline,
    lit,
    max_by,
    min_by,
    named_struct,
    sort_array,
    struct,
)

from tidehouse.operators.running import (
    key_total,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from tidehouse.operators.skew import Lookup
from tidehouse.operators.time_windows import WINDOW_BOUNDS, with_window
from tidehouse.warehouse.folders import materialize

SLICE_EVENTS = 4096


@dataclass(frozen=True)
class FiredWindows:
    """The events of fired windows, with methods to compute per-window results.

    ``events`` has one row per event and window, with the event columns, the ``window`` key columns
    and an increasing ``event_no``. Every result starts with the window key columns, which custom
    functions may reference. These functions build Column expressions, so they run inside the JVM.
    Set ``large`` to reduce and concatenate in slices, so that no task buffers an entire window.
    """

    events: DataFrame
    window: Sequence[str]
    large: bool = False

    @staticmethod
    def first(column: Column | str) -> Column:
        """Return an aggregate expression for the value of the window's first event."""
        return min_by(column, "event_no")

    @staticmethod
    def last(column: Column | str) -> Column:
        """Return an aggregate expression for the value of the window's last event."""
        return max_by(column, "event_no")

    def aggregate(self, *aggregates: Column) -> DataFrame:
        """Aggregate each window to one row without buffering its events. Aggregates may return any type."""
        return self.events.groupBy(*self.window).agg(*aggregates)

    def reduce(
        self,
        value: Column | str,
        combine: Callable[[Column, Column], Column],
        *aggregates: Column,
    ) -> DataFrame:
        """Combine each window's values pairwise, from first to last, into the column ``reduced``.

        For large windows ``combine`` must be associative; it need not be commutative.
        """

        def reduce_array(values: Column) -> Column:
            return F.reduce(
                F.slice(values, 2, F.size(values)),
                values[0],
                lambda left, right: combine(left, right),
            )

        return self._condense(value, reduce_array, "reduced", aggregates)

    def join_texts(self, text: Column | str, separator: str) -> DataFrame:
        """Concatenate each window's strings in event order into the column ``joined``."""
        return self._condense(
            text, lambda texts: array_join(texts, separator), "joined", ()
        )

    def median(self, value: str) -> DataFrame:
        """Compute each window's exact ``median`` from its value counts."""
        counts = materialize(
            self.events.filter(col(value).isNotNull())
            .groupBy(*self.window, value)
            .count()
        )
        running_aggregates = {
            "_below": sum_before(col("count")),
            "_all": key_total(col("count")),
        }
        middle_values = with_running_aggregates(
            counts, running_aggregates, [value], self.window
        ).filter("_all / 2 - _below BETWEEN 0 AND count")
        return middle_values.groupBy(*self.window).agg(avg(value).alias("median"))

    def fold(
        self,
        value: Column | str,
        start: Column,
        merge: Callable[[Column, Column], Column],
        finish: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Fold each window's values in order into the column ``folded``, using an accumulator of any type."""
        return self.process(
            value,
            lambda values: [F.aggregate(values, start, merge, finish).alias("folded")],
        )

    def process(
        self, value: Column | str, rule: Callable[[Column], Sequence[Column]]
    ) -> DataFrame:
        """Return one row per window, with the columns ``rule`` computes from the array of its ordered values."""
        collected = self.aggregate(_collect_in_order(value).alias("_values"))
        return collected.select(*self.window, *rule(col("_values")))

    def apply(self, value: Column | str, rule: Callable[[Column], Column]) -> DataFrame:
        """Map each window's array of ordered values to an array of structs with ``rule``, and explode it into rows."""
        return self.process(value, lambda values: [inline(rule(values))])

    def with_results(self, rows: DataFrame, results: DataFrame) -> DataFrame:
        """Join each window's single result row onto ``rows``, such as its events, without buffering the window."""
        join_key = struct(*self.window).alias("_window")
        results_lookup = Lookup(
            materialize(results.select(join_key, *results.drop(*self.window).columns)),
            "_window",
        )
        return results_lookup.attach(rows.select("*", join_key), rows.columns).drop(
            "_window"
        )

    def _condense(
        self,
        value: Column | str,
        reduce_array: Callable[[Column], Column],
        name: str,
        aggregates: Sequence[Column],
    ) -> DataFrame:
        if not self.large:
            return self.aggregate(
                *aggregates, _collect_in_order(value).alias(name)
            ).withColumn(name, reduce_array(col(name)))
        sliced_events = self.events.withColumn(
            "_slice", call_function("div", col("event_no"), lit(SLICE_EVENTS))
        )
        partials = FiredWindows(sliced_events, [*self.window, "_slice"])._condense(
            value, reduce_array, name, ()
        )
        windowed_partials = FiredWindows(
            partials.withColumnRenamed("_slice", "event_no"), self.window
        )
        reduced = windowed_partials._condense(col(name), reduce_array, name, ())
        return (
            self.with_results(self.aggregate(*aggregates), reduced)
            if aggregates
            else reduced
        )


@dataclass(frozen=True)
class EvaluatedTimeWindows:
    """Per-key tumbling or sliding windows, passed to ``evaluate`` with all their events, including late ones.

    A window is identified by the keys, ``window_start`` and ``window_end``. Its events are numbered
    from 1, ordered by time and then by the tiebreaker columns ``ties``, which must make the order unique.
    """

    time: str
    size: timedelta
    evaluate: Callable[[FiredWindows], DataFrame]
    ties: Sequence[str]
    keys: Sequence[str] = ()
    slide: timedelta | None = None

    def over(self, events: DataFrame) -> DataFrame:
        """Evaluate the windows over a static DataFrame of events."""
        window_columns = [*self.keys, *WINDOW_BOUNDS]
        windowed = with_window(events, self.time, self.size, self.slide)
        numbered = materialize(
            with_row_number(
                windowed, "event_no", [self.time, *self.ties], window_columns
            )
        )
        return self.evaluate(FiredWindows(numbered, window_columns, large=True))


def _collect_in_order(value: Column | str) -> Column:
    """Collect a group's values into an array ordered by ``event_no``."""
    numbered = named_struct(lit("event_no"), col("event_no"), lit("value"), value)
    return sort_array(collect_list(numbered))["value"]
