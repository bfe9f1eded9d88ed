"""Tests for user-defined window functions and windows triggered by arrival time."""

import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    greatest,
    second,
    struct,
    transform,
    when,
)

from tests.helpers import at, row_multiset, create_df, physical_plan
from tidehouse.functions import aggregates as agg
from tidehouse.functions.times import SECOND
from tidehouse.operators import skew, window_rules
from tidehouse.operators.window_feed import WindowFeed
from tidehouse.operators.window_rules import EvaluatedTimeWindows
from tidehouse.streaming.ordered import OrderedJob
from tidehouse.streaming.runs import TableOutput

SCHEMA = "key string, time timestamp_ntz, id bigint, value int"
# Skewed input: nearly all events share the same key and timestamp.
EVENTS = [("hot", at(1), n, n * n % 101) for n in range(1000)] + [
    (None, at(0), 1000, 4),
    (None, at(7), 1001, 5),
]
VALUES = [event[3] for event in EVENTS[:1000]]


def evaluate_windows(spark, window_fn, keys=("key",)):
    return EvaluatedTimeWindows("time", 5 * SECOND, window_fn, ["id"], keys).over(
        create_df(spark, EVENTS[::-1], SCHEMA)
    )


def test_reduces_skewed_window_in_ordered_slices(spark, monkeypatch):
    monkeypatch.setattr(window_rules, "SLICE_EVENTS", 64)
    reduced_df = evaluate_windows(
        spark,
        lambda windows: windows.reduce(col("value").cast("string"), concat),
        keys=(),
    )
    assert row_multiset(reduced_df) == row_multiset(
        [(at(0), at(5), "".join(map(str, [4, *VALUES]))), (at(5), at(10), "5")]
    )
    plan = physical_plan(reduced_df)
    assert "_slice" in plan[plan.rindex("ObjectHashAggregate") :].splitlines()[0]


def test_join_texts_and_median_handle_skewed_window(spark, monkeypatch):
    monkeypatch.setattr(window_rules, "SLICE_EVENTS", 64)
    concatenated_df = evaluate_windows(
        spark, lambda windows: windows.join_texts(col("value").cast("string"), ",")
    )
    assert concatenated_df.filter("key = 'hot'").first().joined == ",".join(
        map(str, VALUES)
    )
    medians_df = evaluate_windows(spark, lambda windows: windows.median("value"))
    assert sorted(row.median for row in medians_df.collect()) == [
        4,
        5,
        statistics.median(VALUES),
    ]
    assert "collect_list" not in physical_plan(medians_df)


def test_window_function_can_access_key_bounds_and_values_and_emit_zero_or_more_rows(
    spark,
):
    def take_first_two_if_early(values):
        selected_values = when(second("window_end") <= 5, F.slice(values, 1, 2))
        return transform(
            selected_values,
            lambda value: struct(concat_ws(":", "key", value).alias("text")),
        )

    result_df = evaluate_windows(
        spark, lambda windows: windows.apply("value", take_first_two_if_early)
    )
    assert sorted(row.text for row in result_df.collect()) == ["4", "hot:0", "hot:1"]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_joins_each_event_to_its_window_results(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    result_df = evaluate_windows(
        spark,
        lambda w: w.with_results(
            w.events, w.reduce("value", greatest, count("*").alias("n"))
        ),
    )
    assert row_multiset(result_df.select("key", "n", "reduced")) == {
        ("hot", 1000, 100): 1000,
        (None, 1, 4): 1,
        (None, 1, 5): 1,
    }


def test_idle_key_windows_fire_exactly_once_across_restarts(
    spark, new_table, run, new_inbox, stops
):
    batches = (
        [("a", at(0), 1, 1)],
        [("b", at(4), 2, 10), ("a", at(4), 3, 100)],
        [("b", at(8), 4, 0)],
    )
    source = new_inbox(SCHEMA).deliver(*batches)
    table = new_table()
    feed = WindowFeed(
        {"total": agg.total("value")},
        4 * SECOND,
        4 * SECOND,
        4 * SECOND,
        ["time", "id"],
        ["key"],
    )
    job = OrderedJob(feed, TableOutput(table), run)
    for steps_before_failure in (4, 3, 5):
        assert stops.after(steps_before_failure, lambda: job.consume(source.stream()))
    job.consume(source.stream())
    expected_rows = [("sliding", "a", at(0), at(4), 1, at(4))]
    expected_rows += [
        ("sliding", key, at(4), at(8), total, at(8))
        for key, total in (("a", 100), ("b", 10))
    ]
    assert row_multiset(spark.sql(f"SELECT * FROM {table.name}")) == row_multiset(
        expected_rows
    )

    job.consume(source.deliver([("b", at(9), 5, 0)]).stream())
    job.end_input()
    assert row_multiset(table.read()) == row_multiset(
        [*expected_rows, ("session", "a", at(0), at(8), 101, at(9))]
    )
    assert {
        row.key
        for row in (run.checkpoint / "carried" / "batch=3" / "carry").read().collect()
    } == {"b"}
