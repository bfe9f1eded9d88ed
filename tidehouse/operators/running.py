"""Running sums, minima and maxima over window partitions that are too large for one task.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task, and all rows of the
table if there is no key. This module range-partitions the rows by (keys, order) into *slices* of
roughly equal size, so a hot key or a traffic spike simply spans more slices:

1. a small sample determines the slice boundaries;
2. each slice is pre-aggregated, before any shuffle, to the totals of its first and last key, the
   only keys that it can share with adjacent slices;
3. the rows are shuffled once, and each slice combines the totals of the preceding slices with its
   local running values.

The boundaries are literals in the plan, so slice assignment is deterministic when a task is recomputed.
They affect only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

ROWS_PER_SLICE = 4_000_000
MAX_SLICES = 2**14
SAMPLES_PER_SLICE = 50
SPACINGS_PER_SLICE = 2**16

_SLICE = "_slice"
_POSITION = "_position"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows with the same key or, with ``whole_key``, over all rows of the key."""

    value: Column
    aggregate: Callable[[Column], Column]
    # Combines the cross-slice total with the slice-local value; either may be null.
    combine: Callable[[Column, Column], Column]
    whole_key: bool = False

    def over(self, value: Column, window_spec: WindowSpec) -> Column:
        """Return the aggregate of ``value`` as a window expression."""
        frame_end = Window.unboundedFollowing if self.whole_key else -1
        return self.aggregate(value).over(
            window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over the key's preceding rows; 0 for its first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda prefix_sum, local_sum: zeroifnull(prefix_sum) + zeroifnull(local_sum),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over the key's preceding rows; null for its first row."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """Return a running minimum over the key's preceding rows; null for its first row."""
    return RunningAggregate(value, F.min, least)


def key_total(value: Column) -> RunningAggregate:
    """Return a sum over all rows of the key."""
    return RunningAggregate(value, F.sum, coalesce, whole_key=True)


def with_running_aggregates(
    rows: DataFrame,
    measures: Mapping[str, RunningAggregate],
    order: Sequence[str],
    keys: Sequence[str] = (),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add one column per measure, computed per key in ascending ``order``, nulls first.

    ``order`` must be unique within a key. ``rows`` is counted and sampled eagerly and scanned
    twice more when the result is evaluated, so cache it if it is expensive to compute.
    """
    slices = RangeSlices.of(rows, [*keys, *order], rows_per_slice)
    sliced = slices.assign(rows)
    # Safe to broadcast: at most three rows per slice, and at most MAX_SLICES slices.
    totals = broadcast(
        _compute_boundary_totals(sliced, slices.touches_bound(keys), measures, keys)
    )
    shuffled = sliced.repartitionById(slices.count, _SLICE)
    # Spark sorts slowly when the leading sort column is constant, as the slice ID is within a task.
    # With no key to lead the window's sort, pre-sort so that its input is already ordered.
    return _aggregate_across_slices(
        shuffled if keys else shuffled.sortWithinPartitions(*order),
        totals,
        measures,
        order,
        keys,
    )


def with_sparse_running_aggregates(
    rows: DataFrame,
    measures: Mapping[str, RunningAggregate],
    order: Sequence[str],
    spacing: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_running_aggregates``, for sparse data such as one row per time window.

    ``order`` must start with an integer column that has only a few rows per key in any range of width ``spacing``.
    Fixed-width slices then have a bounded size, so no counting or sampling is needed.
    """
    sliced = rows.withColumn(
        _SLICE, call_function("div", col(order[0]), lit(spacing * SPACINGS_PER_SLICE))
    )
    return _aggregate_across_slices(
        sliced,
        _compute_boundary_totals(sliced, lit(True), measures, keys),
        measures,
        order,
        keys,
    )


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each key, sorted by ``order``."""
    numbered = with_running_aggregates(rows, {name: sum_before(lit(1))}, order, keys)
    return numbered.withColumn(name, col(name) + 1)


@dataclass(frozen=True)
class RangeSlices:
    """Range partitions with roughly equal row counts. The number of slices is a power of two."""

    columns: StructType
    # The inclusive lower bound of every slice but the first, ascending, each as a JSON object.
    bounds: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[str], rows_per_slice: int = ROWS_PER_SLICE
    ) -> RangeSlices:
        """Choose enough slices to use every core and to keep each near ``rows_per_slice`` rows."""
        columns = rows.select(*order).schema
        row_count = rows.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        target_slices = min(
            max(parallelism, math.ceil(row_count / rows_per_slice)),
            row_count,
            MAX_SLICES,
        )
        if target_slices < 2:
            return cls(columns, [])
        num_slices = 2 ** math.ceil(math.log2(target_slices))
        sample = rows.select(*order).sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
        )
        sorted_sample = sample.agg(
            sort_array(collect_list(struct(*order))).alias("ranked")
        )

        def get_lower_bound(slice_id: Column) -> Column:
            rank = (slice_id / num_slices * size("ranked")).cast("int")
            return to_json(get("ranked", rank), _JSON_OPTIONS)

        bounds = transform(sequence(lit(1), lit(num_slices - 1)), get_lower_bound)
        return cls(columns, sorted_sample.select(bounds).first()[0])

    @property
    def count(self) -> int:
        """The number of slices."""
        return len(self.bounds) + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID, using a binary search with one projection per step."""
        sliced = rows.withColumns(
            {_POSITION: struct(*self.columns.names), _SLICE: lit(0)}
        )
        stride = self.count
        while stride > 1:
            midpoint = get(
                self._array(self.bounds[stride // 2 - 1 :: stride], self.columns),
                _SLICE,
            )
            upper_half = when(col(_POSITION) >= midpoint, 1).otherwise(0)
            sliced = sliced.withColumn(_SLICE, col(_SLICE) * 2 + upper_half)
            stride //= 2
        return sliced.drop(_POSITION)

    def touches_bound(self, keys: Sequence[str]) -> Column:
        """Check whether a row's key matches the key of its slice's lower or upper bound."""
        if not keys:
            return lit(True)
        boundary_keys = self._array(self.bounds, self.columns[: len(keys)])
        return _key(keys).isin(
            get(boundary_keys, col(_SLICE) - 1), get(boundary_keys, _SLICE)
        )

    @staticmethod
    def _array(bounds: Sequence[str], columns: StructType) -> Column:
        return from_json(
            lit(f"[{','.join(bounds)}]"), ArrayType(columns), _JSON_OPTIONS
        )


def _aggregate_across_slices(
    sliced: DataFrame,
    totals: DataFrame,
    measures: Mapping[str, RunningAggregate],
    order: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Compute each measure within each slice, then combine it with the cross-slice totals."""
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    local_aggregates = sliced.withColumns(
        {
            f"_own_{name}": measure.over(measure.value, slice_window)
            for name, measure in measures.items()
        }
    )
    join_condition = (col(_SLICE) == col("_edge_slice")) & _key(keys).eqNullSafe(
        col("_edge_key")
    )
    return local_aggregates.join(totals, join_condition, "left").select(
        *(column for column in sliced.columns if column != _SLICE),
        *(
            measure.combine(col(f"_edge_{name}"), col(f"_own_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _compute_boundary_totals(
    sliced: DataFrame,
    is_boundary: Column,
    measures: Mapping[str, RunningAggregate],
    keys: Sequence[str],
) -> DataFrame:
    """Compute each measure across slices for the keys on slice boundaries. All other keys are grouped under null."""
    boundary_key = when(is_boundary, _key(keys))
    totals = sliced.groupBy(
        col(_SLICE).alias("_edge_slice"), boundary_key.alias("_edge_key")
    ).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_slice_window = Window.partitionBy("_edge_key").orderBy("_edge_slice")
    return totals.select(
        "_edge_slice",
        "_edge_key",
        *(
            measure.over(col(name), cross_slice_window).alias(f"_edge_{name}")
            for name, measure in measures.items()
        ),
    )


def _key(keys: Sequence[str]) -> Column:
    return struct(*keys) if keys else lit(0)
