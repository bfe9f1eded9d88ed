"""Session windows that stay distributed for hot keys and unkeyed streams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_interval, session_window

from tidehouse.functions.aggregates import Aggregates, event_agg_exprs, merge_agg_exprs
from tidehouse.functions.days import day_of
from tidehouse.functions.logic import any_of
from tidehouse.functions.times import time_literal
from tidehouse.operators.summaries import PERIOD, PeriodOf, Summary
from tidehouse.operators.time_windows import with_window

SESSION_BOUNDS = ("session_start", "session_end")
_MAX_RANGES = 16


@dataclass(frozen=True)
class SessionWindows(Summary):
    """Aggregates each key's events into sessions in which consecutive events are at most ``gap`` apart.

    The output contains the keys, ``session_start`` (the first event time), ``session_end`` (the last
    event time plus the gap) and the aggregates.

    Spark's ``session_window`` alone sorts all events of a key in one task. Here events are first
    pre-aggregated into tumbling buckets of width ``gap``, so a bucket never spans two sessions. The
    buckets are merged within each period. Finally, the few partial sessions near period boundaries,
    at most three per key and period, are merged across periods.
    """

    time: str
    gap: timedelta
    aggregates: Aggregates
    keys: Sequence[str] = ()
    period_of: PeriodOf = day_of
    start = "session_start"

    def summarize(self, events: DataFrame) -> DataFrame:
        buckets = with_window(events, self.time, self.gap).groupBy(
            *self.keys, "window_start"
        )
        buckets = buckets.agg(
            F.min(self.time).alias("session_start"),
            (F.max(self.time) + self.gap).alias("session_end"),
            *event_agg_exprs(self.aggregates),
        )
        partials = self._join(self._with_period(buckets), [*self.keys, PERIOD])
        # A bucket from the previous period can contain events up to one gap into this period.
        lookback_start = col("session_start") - 2 * self.gap
        near_boundary = self.period_of(lookback_start) != self.period_of(
            col("session_end")
        )
        return self.merge(partials.filter(near_boundary)).unionByName(
            partials.filter(~near_boundary)
        )

    def reaches(self, updates: DataFrame) -> Column:
        return build_overlap_filter(updates, *SESSION_BOUNDS)

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial sessions by key. Even a hot key has at most one session per ``gap`` interval."""
        return self._with_period(self._join(partials, self.keys))

    def _with_period(self, sessions: DataFrame) -> DataFrame:
        return sessions.withColumn(PERIOD, self.period_of(col("session_start")))

    def _join(self, partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Merge overlapping or adjacent partial sessions."""
        duration_seconds = (col("session_end") - col("session_start")).cast(
            "decimal(18,6)"
        )
        session = session_window("session_start", make_interval(secs=duration_seconds))
        # The bounds are aggregated rather than read from the session window, because Spark would push
        # a downstream filter on the window's own bounds below the merge and change the result.
        return (
            partials.groupBy(*group_cols, session)
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *merge_agg_exprs(self.aggregates),
            )
            .drop("session_window")
        )


def build_overlap_filter(updates: DataFrame, start_col: str, end_col: str) -> Column:
    """Build a predicate matching a superset of the stored sessions that overlap or are adjacent to ``updates``.

    The predicate consists of a few time ranges, so data skipping on file statistics prunes nearly all files.
    """
    time_ranges = sorted(
        updates.groupBy(PERIOD)
        .agg(F.min(start_col), F.max(end_col))
        .drop(PERIOD)
        .collect()
    )
    return any_of(
        (col(end_col) >= time_literal(group[0][0]))
        & (col(start_col) <= time_literal(max(end for _, end in group)))
        for group in batched(time_ranges, 1 + len(time_ranges) // _MAX_RANGES)
    )
