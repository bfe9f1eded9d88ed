"""Base class for mergeable aggregations whose results do not depend on event arrival order."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tidehouse.functions.days import day_of

PERIOD = "period"
# Maps a timestamp to its partition value: ``day_of``, or ``day_and_hour_of`` for high-volume
# streams where a micro-batch should not rewrite a whole day.
PeriodOf = Callable[[Column], Column]


class Summary(ABC):
    """An aggregation that can be computed by merging partial results from any split of its input.

    Each row has a ``PERIOD`` derived from its ``start`` column, so a summary table can be updated
    incrementally by rewriting only the partitions that new events affect.
    """

    start = "window_start"
    period_of: PeriodOf = staticmethod(day_of)
    # Whether merged rows are still partial aggregates, which ``finish`` finalizes independently per period.
    needs_finishing = False

    @abstractmethod
    def summarize(self, events: DataFrame) -> DataFrame:
        """Compute partial aggregates for a batch of events."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates from several ``summarize`` calls as if they came from one."""

    def reaches(self, updates: DataFrame) -> Column | None:
        """Return a predicate for stored rows that may merge with ``updates``, or None if merges never cross periods."""
        return None

    def finish(self, partials: DataFrame) -> DataFrame:
        """Compute the final result from merged partial aggregates, keeping the ``PERIOD`` column."""
        return partials

    def over(self, events: DataFrame) -> DataFrame:
        """Compute the final result for stored events in a single batch."""
        return self.finish(self.summarize(events)).drop(PERIOD)
