"""Tumbling and sliding windows over any time column, and their roll-up to coarser grains.

Windows are aligned to the epoch; the start is inclusive and the end is exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tidehouse.functions.aggregates import Aggregates, event_agg_exprs, merge_agg_exprs
from tidehouse.functions.days import day_of
from tidehouse.functions.times import MICROSECOND, format_duration
from tidehouse.operators.summaries import PERIOD, PeriodOf, Summary

WINDOW_BOUNDS = ("window_start", "window_end")


def with_window(
    df: DataFrame, time_col: str, size: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Add ``window_start`` and ``window_end``, emitting each row once per window that contains it.

    Rows with a null timestamp are dropped.
    """
    window = F.window(time_col, format_duration(size), format_duration(slide or size))
    bounds = {"window_start": col("_window.start"), "window_end": col("_window.end")}
    return df.withColumn("_window", window).withColumns(bounds).drop("_window")


@dataclass(frozen=True)
class TimeWindows(Summary):
    """Aggregates per key and window, including late events. Windows are tumbling unless ``slide`` is set.

    Events are pre-aggregated into *panes*, the largest tumbling windows that never cross a window
    boundary. Only the panes, not the events, are then replicated for each overlapping sliding window.
    """

    time: str
    size: timedelta
    aggregates: Aggregates
    keys: Sequence[str] = ()
    slide: timedelta | None = None
    period_of: PeriodOf = day_of

    def summarize(self, events: DataFrame) -> DataFrame:
        pane_micros = math.gcd(
            self.size // MICROSECOND, (self.slide or self.size) // MICROSECOND
        )
        panes = with_window(events, self.time, pane_micros * MICROSECOND).groupBy(
            *self.keys, *WINDOW_BOUNDS
        )
        windows = panes.agg(*event_agg_exprs(self.aggregates))
        if self.slide not in (None, self.size):
            windowed_panes = with_window(windows, "window_start", self.size, self.slide)
            windows = windowed_panes.groupBy(*self.keys, *WINDOW_BOUNDS).agg(
                *merge_agg_exprs(self.aggregates)
            )
        return windows.withColumn(PERIOD, self.period_of(col("window_start")))

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys, *WINDOW_BOUNDS, PERIOD).agg(
            *merge_agg_exprs(self.aggregates)
        )


def roll_up(
    base_windows: DataFrame,
    grains: Mapping[str, timedelta],
    aggregates: Aggregates,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Roll up tumbling windows to coarser grains, returning all levels labelled by a ``grain`` column.

    ``base_windows`` holds the windows of the first (finest) grain. All levels are computed from it
    in one additional aggregation, so the events are read only once.
    """
    base_size = next(iter(grains.values()))
    windowed = base_windows
    for grain, size in grains.items():
        if size % base_size:
            raise ValueError(f"a grain of {size} is not a multiple of {base_size}")
        windowed = windowed.withColumn(
            f"_in_{grain}", F.window("window_start", format_duration(size)).start
        )
    levels = [
        struct(lit(grain).alias("grain"), col(f"_in_{grain}").alias("window_start"))
        for grain in grains
    ]
    return (
        windowed.select(*keys, inline(array(*levels)), *aggregates)
        .groupBy("grain", *keys, "window_start")
        .agg(*merge_agg_exprs(aggregates))
    )
