"""Measure event arrival delays and estimate a watermark delay for each source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
)

from tidehouse.functions.aggregates import integer_quantiles
from tidehouse.functions.times import micros_between
from tidehouse.operators.skew import Lookup
from tidehouse.operators.time_windows import with_window


def compute_delay_quantiles(
    events: DataFrame,
    time_column: str,
    arrival_column: str,
    window_size: timedelta,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the event count and the maximum and named quantiles of delay (in microseconds) per arrival window."""
    delay = micros_between(col(time_column), col(arrival_column))
    windows = with_window(
        events.filter(col(time_column).isNotNull()), arrival_column, window_size
    ).groupBy("window_start")
    summary_df = windows.agg(
        count("*").alias("event_count"),
        F.max(delay).alias("max_us"),
        integer_quantiles(delay, list(probabilities.values())).alias("quantiles"),
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(probabilities)
    }
    return summary_df.withColumns(quantile_columns).drop("quantiles")


@dataclass(frozen=True)
class WatermarkDelayModel:
    """Estimates the watermark delay each source needs for a ``coverage`` fraction of its events to arrive.

    Each source's delay quantile is shrunk toward the global quantile, which acts as a prior with
    the weight of ``prior_events`` observations. Shrinkage is applied in log space because delays
    span orders of magnitude, and it weakens as the source's sample size grows.
    """

    source: str
    time: str
    arrival: str
    coverage: float = 0.95
    longest_wait_ms: float = 60_000.0
    prior_events: int = 5

    def fit(self, events: DataFrame) -> DataFrame:
        """Return ``train_events`` and ``wait_ms`` per source, plus a null-source fallback row for unseen sources."""
        delays_df = self._delays(events)
        quantile = percentile_approx("delay_ms", self.coverage, 2_000)
        global_stats_df = delays_df.agg(
            count("*"), coalesce(quantile, lit(self.longest_wait_ms))
        )
        event_count, global_wait_ms = global_stats_df.first()

        source_weight = count("*") / (count("*") + self.prior_events)
        wait_ms = expm1(
            source_weight * log1p(quantile)
            + (1 - source_weight) * log1p(lit(global_wait_ms))
        )
        per_source_df = delays_df.groupBy(self.source).agg(
            count("*").alias("train_events"),
            self._clamped(F.round(wait_ms, 3)).alias("wait_ms"),
        )
        fallback_df = events.sparkSession.range(1).select(
            lit(None), lit(event_count), lit(global_wait_ms)
        )
        return per_source_df.union(fallback_df)

    def evaluate(self, estimates: DataFrame, events: DataFrame) -> DataFrame:
        """Report the watermark delay of each source in ``events`` and how many of its events arrive within it."""
        global_wait_ms = (
            estimates.filter(col(self.source).isNull()).select("wait_ms").scalar()
        )
        enriched_df = (
            Lookup(estimates, self.source)
            .attach(self._delays(events), [self.arrival])
            .withColumns(
                {
                    "train_events": coalesce("train_events", lit(0)),
                    "wait_ms": coalesce("wait_ms", global_wait_ms),
                }
            )
        )
        covered_count = count_if(col("delay_ms") <= col("wait_ms"))
        return (
            enriched_df.groupBy(self.source, "train_events", "wait_ms")
            .agg(count("*").alias("test_events"), covered_count.alias("covered_events"))
            .select(
                self.source, "train_events", "test_events", "wait_ms", "covered_events"
            )
        )

    def _delays(self, events: DataFrame) -> DataFrame:
        delay_ms = micros_between(col(self.time), col(self.arrival)) / 1000
        valid_df = events.filter(
            col(self.source).isNotNull() & col(self.time).isNotNull()
        )
        return valid_df.select(
            self.source, self._clamped(delay_ms).alias("delay_ms"), self.arrival
        )

    def _clamped(self, milliseconds: Column) -> Column:
        return least(greatest(milliseconds, lit(0.0)), lit(self.longest_wait_ms))
