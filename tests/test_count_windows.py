"""Tests for count and trigger windows in batch and streaming mode, including micro-batch splits and restarts."""

import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit, pandas_udf, struct, transform

from tests.helpers import row_multiset, create_df
from tidehouse.functions import aggregates as agg
from tidehouse.operators.count_windows import CountWindows
from tidehouse.operators.trigger_windows import TriggerWindows
from tidehouse.streaming.ordered import OrderedJob
from tidehouse.streaming.runs import BatchOutput, EventFilter

SCHEMA = "position bigint, key string, value int"
DIGITS = [(digit, "k", digit) for digit in range(10)]


def listed(windows):
    return windows.process(
        "value", lambda values: [values.cast("string").alias("values")]
    )


def random_events(count):
    rng = random.Random(count)
    return [
        (position, rng.choice(["a", "a", "a", "b", None]), rng.randrange(10))
        for position in range(count)
    ]


def reference_windows(events, size, slide, keyed):
    values_by_key = defaultdict(list)
    for _, key, value in events:
        values = values_by_key[key if keyed else None]
        values.append(value)
        if len(values) % slide == 0:
            yield (*([key] if keyed else []), len(values) // slide, str(values[-size:]))


def collect_digit_windows(spark, size, window_fn, slide=None):
    windows = CountWindows(size, window_fn, ["position"], slide=slide).over(
        create_df(spark, DIGITS[::-1], SCHEMA)
    )
    return [row[1:] for row in sorted(windows.collect())]


def test_reduce_combines_values_in_order(spark):
    sums = collect_digit_windows(
        spark, 2, lambda windows: windows.reduce("value", lambda a, b: a + b)
    )
    assert sums == [(1,), (5,), (9,), (13,), (17,)]
    concatenated = collect_digit_windows(
        spark, 3, lambda windows: windows.reduce(col("value").cast("string"), concat)
    )
    assert concatenated == [("012",), ("345",), ("678",)]


def test_aggregate_can_change_result_type(spark):
    results = collect_digit_windows(
        spark, 5, lambda windows: windows.aggregate(F.sum("value"), avg("value"))
    )
    assert results == [(10, 2.0), (35, 7.0)]


def test_aggregate_supports_pandas_udf(spark):
    @pandas_udf("double")
    def median(values: pd.Series) -> float:
        return values.median()

    assert collect_digit_windows(
        spark, 4, lambda windows: windows.aggregate(median("value"))
    ) == [(1.5,), (5.5,)]


def test_fold_supports_custom_accumulator(spark):
    def fold_digits(windows):
        return windows.fold(
            "value",
            lit(0),
            lambda acc, digit: acc * 10 + digit,
            lambda acc: acc.cast("string"),
        )

    assert collect_digit_windows(spark, 5, fold_digits) == [("1234",), ("56789",)]


def test_apply_emits_any_number_of_rows(spark):
    def filter_above_six(values):
        return transform(
            F.filter(values, lambda value: value > 6),
            lambda value: struct(value.alias("value")),
        )

    assert collect_digit_windows(
        spark, 5, lambda windows: windows.apply("value", filter_above_six)
    ) == [(7,), (8,), (9,)]


def test_first_sliding_window_is_partial(spark):
    assert collect_digit_windows(spark, 2, listed, slide=1)[:3] == [
        ("[0]",),
        ("[0, 1]",),
        ("[1, 2]",),
    ]


def test_size_must_be_positive():
    with pytest.raises(ValueError):
        CountWindows(0, listed, ["position"])


@pytest.mark.parametrize(
    "size, slide, keys",
    [
        (5, 5, []),
        (1, 1, []),
        (2, 1, []),
        (5, 5, ["key"]),
        (5, 2, ["key"]),
        (2, 5, ["key"]),
    ],
)
def test_windows_are_independent_of_batch_boundaries(
    folder, run, new_inbox, size, slide, keys
):
    events = random_events(43)
    source = new_inbox(SCHEMA).deliver(
        events[:1], [], events[1:18][::-1], events[18:20], events[20:]
    )
    job = OrderedJob(
        CountWindows(size, listed, ["position"], keys, slide),
        BatchOutput(folder / "out"),
        run,
    )
    job.consume(source.stream())
    assert row_multiset(job.output.read()) == row_multiset(
        reference_windows(events, size, slide, bool(keys))
    )


def test_partial_windows_recover_from_interruption_at_any_step(
    folder, run, new_inbox, stops
):
    events = random_events(14)
    invalid_event = (99, "a", None)
    source = new_inbox(SCHEMA).deliver(events[:7], [*events[7:], invalid_event])
    event_filter = EventFilter(col("value") >= 0, BatchOutput(folder / "aside"))
    job = OrderedJob(
        CountWindows(3, listed, ["position"], ["key"]),
        BatchOutput(folder / "out"),
        run,
        event_filter,
    )
    stops.at_every_step(lambda: job.consume(source.stream()))
    assert row_multiset(job.output.read()) == row_multiset(
        reference_windows(events, 3, 3, keyed=True)
    )
    assert row_multiset(event_filter.set_aside.read()) == row_multiset([invalid_event])


def test_checkpoint_retains_only_latest_state_versions(folder, run, new_inbox):
    source = new_inbox(SCHEMA).deliver(*([event] for event in DIGITS[:4]))
    OrderedJob(
        CountWindows(3, listed, ["position"]), BatchOutput(folder / "out"), run
    ).consume(source.stream())
    assert BatchOutput(run.checkpoint / "carried").batch_ids() == [2, 3]


def test_out_of_order_batches_fail_unless_order_check_is_disabled(
    folder, run, new_inbox
):
    source = new_inbox(SCHEMA).deliver(DIGITS[5:6], [], DIGITS[:1])
    windows = CountWindows(2, listed, ["position"])
    output = BatchOutput(folder / "out")
    with pytest.raises(StreamingQueryException, match="arrived before"):
        OrderedJob(windows, output, run).consume(source.stream())
    assert output.read().isEmpty()
    OrderedJob(windows, output, run, check_order=False).consume(source.stream())
    assert row_multiset(output.read()) == row_multiset([(1, "[5, 0]")])


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_trigger_windows_fire_only_when_condition_is_met(
    spark, folder, run, new_inbox, stops, keys
):
    events = random_events(60)
    expected = []
    pending = defaultdict(list)
    trigger_counts = defaultdict(int)
    for _, key, value in events:
        group = (key,) if keys else ()
        pending[group].append(value)
        if value >= 8:
            trigger_counts[group] += 1
            expected.append(
                (
                    *group,
                    trigger_counts[group],
                    len(pending[group]),
                    sum(pending.pop(group)),
                )
            )

    aggregates = {"events": agg.count(), "total": agg.total("value")}
    windows = TriggerWindows(col("value") >= 8, aggregates, ["position"], keys)
    assert row_multiset(windows.over(create_df(spark, events, SCHEMA))) == row_multiset(
        expected
    )

    source = new_inbox(SCHEMA).deliver(
        events[:2], events[2:25], events[25:26], events[26:]
    )
    job = OrderedJob(windows, BatchOutput(folder / "out"), run)
    assert stops.after(5, lambda: job.consume(source.stream()))
    job.consume(source.stream())
    job.end_input()
    assert row_multiset(job.output.read()) == row_multiset(expected)
