"""Keyed event-time windows using Spark's built-in watermark and state store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tidehouse.functions.times import ntz_to_instant, format_duration, instant_to_ntz
from tidehouse.session import Materializer, default_settings
from tidehouse.streaming.runs import STATE_SETTINGS, BatchOutput, Run


@dataclass(frozen=True)
class WatermarkedSums:
    """Per-key count and sum over tumbling windows. Closed windows are appended and evicted from state.

    Spark advances the watermark only between micro-batches, so a late event may still be counted
    where ``EventTimeWindows`` would drop it. In return, events need no sorting and are
    aggregated before the shuffle. ``time`` names a ``TIMESTAMP_NTZ`` column.
    """

    time: str
    value: str
    keys: Sequence[str]
    size: timedelta
    delay: timedelta
    output: BatchOutput
    run: Run

    def consume(self, stream: DataFrame) -> None:
        """Process the stream. Windows that are still open stay open for the next call."""
        windows = (
            stream.withColumn(self.time, ntz_to_instant(col(self.time) + self._shift))
            .withWatermark(self.time, format_duration(self.delay))
            .groupBy(*self.keys, window(self.time, format_duration(self.size)))
            .agg(count("*").alias("count"), F.sum(self.value).alias("sum"))
        )
        self.output.claim(self.run)
        with default_settings(stream.sparkSession, STATE_SETTINGS):
            self.run.for_each_batch(self._report(windows), self._append)

    def end_input(self) -> None:
        """Mark the stream as complete and flush the open windows from the state store."""
        if self.output.batch_ids():
            state = self.run.checkpoint.read(file_format="statestore")
            self.output.of_batch("end").publish(
                self._report(state.select("key.*", "value.*"))
            )

    @property
    def _shift(self) -> timedelta:
        """The offset, in whole windows, that moves event times past 1970, where Spark's watermark starts."""
        return ((date(1970, 1, 1) - date.min) // self.size + 1) * self.size

    def _append(
        self, closed_windows: DataFrame, batch_id: int, cache: Materializer
    ) -> None:
        if self.output.of_batch("end").exists():
            raise RuntimeError(
                "the stream was declared complete, but more events have come"
            )
        if not self.output.of_batch(batch_id).publish(closed_windows):
            # This replayed batch already has output, but it must still be evaluated to commit its state.
            closed_windows.write.format("noop").mode("append").save()

    def _report(self, windows: DataFrame) -> DataFrame:
        return windows.select(
            *self.keys,
            (instant_to_ntz(col("window.start")) - self._shift).alias("window_start"),
            (instant_to_ntz(col("window.end")) - self._shift).alias("window_end"),
            col("count").alias("event_count"),
            col("sum").alias("value_sum"),
        )
