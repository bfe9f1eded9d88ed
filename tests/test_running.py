"""Tests that range-partitioned running aggregates match a sequential pass and slices stay balanced under skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.helpers import at, row_multiset, create_df
from tidehouse.operators.running import (
    RangeSlices,
    key_total,
    max_before,
    sum_before,
    with_row_number,
    with_running_aggregates,
)

SCHEMA = "key string, time timestamp_ntz, id bigint, value bigint"


def reference_running_totals(rows, keyed):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or at(0), row[2])
    ):
        groups[row[0] if keyed else None].append(row)
    for group in groups.values():
        total = sum(row[3] for row in group)
        for position, row in enumerate(group):
            preceding_values = [preceding_row[3] for preceding_row in group[:position]]
            yield (
                *row,
                sum(preceding_values),
                max(preceding_values, default=None),
                total,
            )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize(
    "size, rows_per_slice", [(0, 10), (1, 10), (3, 10), (500, 1000), (500, 4)]
)
def test_running_aggregates_match_sequential_reference(
    spark, keys, size, rows_per_slice
):
    rng = random.Random(size)
    key_values = ["hot"] * 20 + [
        None,
        None,
        "",
        'a"b',
        "😀",
        "～",
        *map(str, range(30)),
    ]
    timestamps = [None, at(-0.000001), *[at(5)] * 5, at(5.000001), at(9)]
    rows = [
        (rng.choice(key_values), rng.choice(timestamps), id_, rng.randint(-9, 9))
        for id_ in range(size)
    ]
    value_col = col("value")
    aggregates = {
        "sum": sum_before(value_col),
        "max": max_before(value_col),
        "total": key_total(value_col),
    }

    result_df = with_running_aggregates(
        create_df(spark, rows, SCHEMA), aggregates, ["time", "id"], keys, rows_per_slice
    )
    assert row_multiset(result_df) == row_multiset(
        reference_running_totals(rows, bool(keys))
    )


def test_slices_stay_balanced_with_skewed_key_and_timestamp(spark):
    is_hot = col("id") % 3 == 0
    df = spark.range(120_000).withColumns(
        {
            "key": when(is_hot, 7).otherwise(col("id") % 1000),
            "time": when(is_hot, 0).otherwise(col("id")),
        }
    )
    slices = RangeSlices.of(df, ["key", "time", "id"], rows_per_slice=2_000)
    slice_sizes = [
        row["count"] for row in slices.assign(df).groupBy("_slice").count().collect()
    ]
    assert len(slice_sizes) == slices.count >= 64
    assert max(slice_sizes) < 2 * 120_000 / slices.count


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(50_000, numPartitions=13).withColumn("rank", 50_000 - col("id"))
    assert (
        with_row_number(df, "number", ["rank"]).filter("number = rank").count()
        == 50_000
    )
