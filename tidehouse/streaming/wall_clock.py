"""Processing-time windows for streams whose events have no event time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from tidehouse.functions.aggregates import Aggregate, Aggregates, event_agg_exprs
from tidehouse.functions.times import instant_to_ntz
from tidehouse.operators.sessions import SessionWindows
from tidehouse.operators.time_windows import TimeWindows
from tidehouse.operators.window_kinds import CombinedWindows

PROCESSED_AT_COLUMN = "processed_at"


def with_processing_time(stream: DataFrame) -> DataFrame:
    """Add the UTC start time of the micro-batch to each event.

    Spark records this time in the checkpoint, so a replayed batch gets the same timestamp.
    """
    return stream.withColumn(PROCESSED_AT_COLUMN, instant_to_ntz(current_timestamp()))


class ProcessingTimeWindows(CombinedWindows):
    """Tumbling, sliding and session windows over a stream from ``with_processing_time``."""

    def __init__(
        self, aggregates: Aggregates, size: timedelta, slide: timedelta, gap: timedelta
    ) -> None:
        self._aggregates = aggregates
        merge_aggs = {
            name: Aggregate(agg.merge(col(name)), agg.merge)
            for name, agg in aggregates.items()
        }
        super().__init__(
            tumbling=TimeWindows(PROCESSED_AT_COLUMN, size, merge_aggs),
            sliding=TimeWindows(PROCESSED_AT_COLUMN, size, merge_aggs, slide=slide),
            session=SessionWindows(PROCESSED_AT_COLUMN, gap, merge_aggs),
        )

    def summarize(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate once for all three window types, since all events in a micro-batch share a timestamp."""
        return super().summarize(
            events.groupBy(PROCESSED_AT_COLUMN).agg(*event_agg_exprs(self._aggregates))
        )
