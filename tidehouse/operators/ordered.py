"""Base class for stateful operators whose results depend on event arrival order."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidehouse.session import Materializer


class BatchResult(NamedTuple):
    """The output of one micro-batch: final ``results`` and the state (``carry``) for the next batch."""

    results: DataFrame
    carry: DataFrame


class OrderedOperator(ABC):
    """Processes a stream in micro-batches, each as a distributed batch job.

    State is a DataFrame rather than a value per key, so no key is tied to one task. Results do
    not depend on batch boundaries.
    """

    # The columns that define arrival order. Together they uniquely identify an event.
    order: Sequence[str]

    @property
    def independent_keys(self) -> Sequence[str]:
        """The key columns if each key's state depends only on its own events, otherwise empty."""
        return ()

    @abstractmethod
    def step(
        self, events: DataFrame, state: DataFrame | None, materialize: Materializer
    ) -> BatchResult:
        """Process the next micro-batch. ``materialize`` caches DataFrames that are used more than once."""

    def flush(self, state: DataFrame) -> DataFrame | None:
        """Return the results to emit at the end of input, if any."""
        return None

    def over(
        self, events: DataFrame, materialize: Materializer = lambda df: df
    ) -> DataFrame:
        """Process a complete, stored stream as one batch. Pass ``materialize`` to avoid repeated scans."""
        results, state = self.step(events, None, materialize)
        flushed = self.flush(state)
        return results if flushed is None else results.unionByName(flushed)
