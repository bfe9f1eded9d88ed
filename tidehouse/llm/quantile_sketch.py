"""Mergeable quantile sketches of positive values, stored as DataFrame rows (DDSketch; Masson et al., 2019).

A sketch counts values in logarithmically spaced bins. Merging sums the counts, so the result is independent
of partitioning, and a sketch's size depends on the range of its values rather than the group's row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, when

RELATIVE_ERROR = 0.01
_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


@dataclass(frozen=True)
class QuantileSketches:
    """One sketch per group of ``keys``. ``bins`` contains the key columns plus ``bin`` and ``count``."""

    bins: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], value_col: str) -> QuantileSketches:
        """Build a sketch of ``value_col`` for each group, ignoring null and non-positive values."""
        bin_index = ceil(log(value_col) / math.log(_BIN_GROWTH_FACTOR)).alias("bin")
        return cls(
            df.filter(col(value_col) > 0).groupBy(*keys, bin_index).count(), keys
        )

    def merged(
        self, keys: Sequence[str], *others: QuantileSketches
    ) -> QuantileSketches:
        """Merge these sketches with ``others`` and roll them up to the given grouping keys."""
        bins = self.bins
        for other in others:
            bins = bins.unionByName(other.bins)
        return QuantileSketches(
            bins.groupBy(*keys, "bin").agg(F.sum("count").alias("count")), keys
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return each sketch's keys, value ``count`` and named quantiles, accurate to within ``RELATIVE_ERROR``."""
        window = Window.partitionBy(*self.keys)
        cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
        bin_center = F.pow(lit(_BIN_GROWTH_FACTOR), "bin") * (1 - RELATIVE_ERROR)
        estimates = [
            F.min(when(col("reached") >= p, bin_center)).alias(name)
            for name, p in probabilities.items()
        ]
        return (
            self.bins.withColumn("reached", cdf)
            .groupBy(*self.keys)
            .agg(F.sum("count").alias("count"), *estimates)
        )
