"""Aggregates whose partial results can be merged.

Merging allows a window to be computed from partial aggregates: per task, per micro-batch, per
sliding window pane or per session fragment.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    flatten,
    hll_sketch_agg,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    when,
    xxhash64,
)

# 2**14 registers: 8 KiB per sketch and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Normalized rank error is below 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


@dataclass(frozen=True)
class Aggregate:
    """A mergeable aggregate: ``of_events`` aggregates raw rows and ``merge`` combines the partial results.

    ``merge`` must be associative and commutative.
    """

    of_events: Column
    merge: Callable[[Column], Column]


Aggregates = Mapping[str, Aggregate]


def event_agg_exprs(aggregates: Aggregates) -> list[Column]:
    """Return aliased expressions that aggregate raw rows."""
    return [aggregate.of_events.alias(name) for name, aggregate in aggregates.items()]


def merge_agg_exprs(aggregates: Aggregates) -> list[Column]:
    """Return aliased expressions that merge partial results."""
    return [
        aggregate.merge(col(name)).alias(name) for name, aggregate in aggregates.items()
    ]


def count(condition: Column | None = None) -> Aggregate:
    """Count all rows, or only those matching ``condition`` if given."""
    return Aggregate(F.count("*") if condition is None else count_if(condition), F.sum)


def total(column: Column | str) -> Aggregate:
    """Sum the values. 32-bit integers are widened to 64 bits."""
    return Aggregate(F.sum(column), F.sum)


def minimum(column: Column | str) -> Aggregate:
    """Compute the minimum value."""
    return Aggregate(F.min(column), F.min)


def maximum(column: Column | str) -> Aggregate:
    """Compute the maximum value."""
    return Aggregate(F.max(column), F.max)


def elements(*columns: Column | str) -> Aggregate:
    """Collect ``columns`` into an unordered array of structs. Unlike other aggregates, it grows with the window."""
    return Aggregate(
        collect_list(struct(*columns)), lambda partial: flatten(collect_list(partial))
    )


def distinct_sketch(column: Column | str) -> Aggregate:
    """Build a HyperLogLog sketch of the values. Use ``hll_sketch_estimate`` to estimate the distinct count."""
    # Hash the values first because the sketch ignores empty strings.
    return Aggregate(
        hll_sketch_agg(xxhash64(column), DISTINCT_SKETCH_BITS), hll_union_agg
    )


def integer_quantiles(column: Column, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles, each an actual input value, or null if there are no values.

    ``percentile_approx`` uses doubles, so above 2**53 it can return IDs that are not in the input.
    """
    sketch = kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE)
    ranks = lit(list(probabilities)).cast("array<double>")
    return when(F.count(column) > 0, kll_sketch_get_quantile_bigint(sketch, ranks))
