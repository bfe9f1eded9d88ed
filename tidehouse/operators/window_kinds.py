"""Combine several kinds of window aggregation over the same events into one DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tidehouse.operators.sessions import (
    SESSION_BOUNDS,
    SessionWindows,
    build_overlap_filter,
)
from tidehouse.operators.summaries import Summary
from tidehouse.operators.time_windows import WINDOW_BOUNDS, TimeWindows
from tidehouse.session import union_all

KIND_COLUMN = "window_kind"


class CombinedWindows(Summary):
    """A union of windows with the same keys, aggregates and periods, labeled by name in ``window_kind``.

    Session bounds are renamed to ``window_start`` and ``window_end`` so that all kinds share one schema.
    """

    def __init__(self, **windows_by_kind: TimeWindows | SessionWindows) -> None:
        self._kinds = windows_by_kind
        self.period_of = next(iter(windows_by_kind.values())).period_of

    def summarize(self, events: DataFrame) -> DataFrame:
        return self._stacked(lambda kind, windows: windows.summarize(events))

    def merge(self, partials: DataFrame) -> DataFrame:
        def merge_kind(kind: str, windows: Summary) -> DataFrame:
            column_mapping = (
                dict(zip(WINDOW_BOUNDS, SESSION_BOUNDS))
                if isinstance(windows, SessionWindows)
                else {}
            )
            return windows.merge(
                partials.filter(col(KIND_COLUMN) == kind)
                .drop(KIND_COLUMN)
                .withColumnsRenamed(column_mapping)
            )

        return self._stacked(merge_kind)

    def reaches(self, new_partials: DataFrame) -> Column:
        return build_overlap_filter(new_partials, *WINDOW_BOUNDS)

    def _stacked(self, build_df: Callable[[str, Summary], DataFrame]) -> DataFrame:
        column_mapping = dict(zip(SESSION_BOUNDS, WINDOW_BOUNDS))
        return union_all(
            build_df(kind, windows)
            .withColumnsRenamed(column_mapping)
            .select(lit(kind).alias(KIND_COLUMN), "*")
            for kind, windows in self._kinds.items()
        )
