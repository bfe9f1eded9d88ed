"""Global windows that fire only when an event matches a trigger condition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidehouse.functions.aggregates import (
    Aggregates,
    maximum,
    event_agg_exprs,
    merge_agg_exprs,
)
from tidehouse.operators.ordered import OrderedOperator, BatchResult
from tidehouse.operators.running import sum_before, with_running_aggregates
from tidehouse.session import Materializer


@dataclass(frozen=True)
class TriggerWindows(OrderedOperator):
    """Aggregates each key's events up to and including one that matches ``fires``, then emits and resets the window.

    The output contains the keys, ``firing_no`` (1-based per key) and the aggregates. Neither time
    nor the end of input fires a window. State holds only the partial aggregates of an open window,
    so its event count does not matter.
    """

    fires: Column
    aggregates: Aggregates
    order: Sequence[str]
    keys: Sequence[str] = ()

    @property
    def independent_keys(self) -> Sequence[str]:
        return self.keys

    def step(
        self, events: DataFrame, state: DataFrame | None, materialize: Materializer
    ) -> BatchResult:
        group_cols = [*self.keys, "firing_no"]
        has_fired = col("_fired")
        aggregates = {**self.aggregates, "_fired": maximum(col("_firings") > 0)}
        windows = (
            self._number(events, state)
            .groupBy(*group_cols)
            .agg(*event_agg_exprs(aggregates))
        )
        if state is not None:
            windows = windows.unionByName(state.filter(~has_fired))
            windows = windows.groupBy(*group_cols).agg(*merge_agg_exprs(aggregates))
        windows = materialize(windows)

        all_windows = windows if state is None else windows.unionByName(state)
        last_firings = (
            all_windows.filter(has_fired)
            .groupBy(*self.keys, "_fired")
            .agg(F.max("firing_no").alias("firing_no"))
        )
        next_state = windows.filter(~has_fired).unionByName(
            last_firings, allowMissingColumns=True
        )
        return BatchResult(windows.filter(has_fired).drop("_fired"), next_state)

    def _number(self, events: DataFrame, state: DataFrame | None) -> DataFrame:
        """Assign each event its window's ``firing_no``: the number of preceding firings for its key plus one."""
        df = events.withColumn(
            "_firings", when(self.fires, 1).otherwise(0).cast("bigint")
        )
        df = df.withColumn("_fresh", lit(True))
        order = self.order
        if state is not None:
            # Seed the running sum with one leading row per key holding its firing count from previous batches.
            prior_firings = state.filter("_fired").select(
                *self.keys,
                col("firing_no").alias("_firings"),
                lit(False).alias("_fresh"),
            )
            df = df.unionByName(prior_firings, allowMissingColumns=True)
            order = ["_fresh", *order]
        numbered = with_running_aggregates(
            df, {"firing_no": sum_before(col("_firings"))}, order, self.keys
        )
        return numbered.filter("_fresh").withColumn("firing_no", col("firing_no") + 1)
