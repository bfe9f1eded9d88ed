"""Tests for watermarked windows against a sequential Python reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import at, row_multiset, create_df
from tidehouse.functions import aggregates as agg
from tidehouse.functions.times import SECOND
from tidehouse.loads import late_repair
from tidehouse.operators import running, skew
from tidehouse.operators.lateness import EventTimeWindows
from tidehouse.operators.watermarks import (
    EventClock,
    PeriodicWatermarks,
    find_late_events,
)
from tidehouse.sources.streams import replay_as_stream
from tidehouse.streaming.ordered import OrderedJob
from tidehouse.streaming.runs import BatchOutput
from tidehouse.streaming.watermarked import WatermarkedSums

SCHEMA = "arrival timestamp_ntz, id bigint, time timestamp_ntz, value int"


def clock(delay):
    return EventClock("time", ["arrival", "id"], delay * SECOND)


def make_sum_windows(size, delay):
    return EventTimeWindows(clock(delay), size * SECOND, {"total": agg.total("value")})


def make_events(*seconds):
    """Build events that arrive three per second, each with its event time in seconds as its value."""
    return [(at(i // 3), i, at(second), second) for i, second in enumerate(seconds)]


def out_of_order_seconds(count):
    rng = random.Random(count)
    return [
        i - 10 + rng.choice([0, 0, -1, -3, -9, 2]) + 1000 * (i > 45)
        for i in range(count)
    ]


def reference_windows(seconds, size, delay):
    open_windows, watermark = defaultdict(int), float("-inf")
    for arrival, _, _, second in make_events(*seconds):
        if (end := second // size * size + size) > watermark:
            open_windows[end] += second
        watermark = max(watermark, second - delay)
        for end in [end for end in open_windows if end <= watermark]:
            yield at(end - size), at(end), open_windows.pop(end), arrival, at(watermark)
    for end, total in open_windows.items():
        yield at(end - size), at(end), total, None, None


def test_tumbling_window_sums(spark):
    events_df = create_df(spark, make_events(*range(10)), SCHEMA)
    assert [
        row.total for row in sorted(make_sum_windows(5, 2).over(events_df).collect())
    ] == [10, 35]
    assert [
        row.total for row in sorted(make_sum_windows(1, 0).over(events_df).collect())
    ] == list(range(10))


def test_event_is_late_only_after_its_window_closes(spark):
    late_df = find_late_events(
        create_df(spark, make_events(6, 1, 7, 4, 5), SCHEMA), clock(2), 5 * SECOND
    )
    assert row_multiset(late_df.select("value", "missed_by_us")) == row_multiset(
        [(4, 0)]
    )


@pytest.mark.parametrize("size, delay", [(5, 2), (1, 0), (2, 7), (3, 3)])
def test_windows_and_close_times_are_independent_of_batch_boundaries(
    folder, run, new_inbox, size, delay
):
    events = make_events(*out_of_order_seconds(60))
    source = new_inbox(SCHEMA).deliver(
        events[:1], [], events[1:20][::-1], events[20:46], events[46:]
    )
    job = OrderedJob(make_sum_windows(size, delay), BatchOutput(folder / "out"), run)
    job.consume(source.stream())
    job.end_input()
    assert row_multiset(job.output.read()) == row_multiset(
        reference_windows(out_of_order_seconds(60), size, delay)
    )


def test_windows_close_correctly_with_multiple_slices_and_no_broadcast(
    spark, folder, run, monkeypatch
):
    monkeypatch.setattr(running, "SPACINGS_PER_SLICE", 2)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    events_df = create_df(
        spark,
        random.Random(0).sample(make_events(*out_of_order_seconds(60)), 60),
        SCHEMA,
    )
    job = OrderedJob(make_sum_windows(3, 4), BatchOutput(folder / "out"), run)
    for _ in range(2):
        job.consume(
            replay_as_stream(
                events_df,
                ["arrival", "id"],
                folder / "recording",
                batches=2,
                files_per_batch=3,
            )
        )
    job.end_input()
    assert job.output.batch_ids() == [0, 1]
    assert row_multiset(job.output.read()) == row_multiset(
        reference_windows(out_of_order_seconds(60), 3, 4)
    )


def test_windows_are_written_exactly_once_despite_interruptions(
    folder, run, new_inbox, stops
):
    events = make_events(*out_of_order_seconds(20))
    source = new_inbox(SCHEMA).deliver(events[:9], events[9:])
    job = OrderedJob(make_sum_windows(5, 2), BatchOutput(folder / "out"), run)

    def run_to_completion():
        job.consume(source.stream())
        job.end_input()

    stops.at_every_step(run_to_completion)
    assert row_multiset(job.output.read()) == row_multiset(
        reference_windows(out_of_order_seconds(20), 5, 2)
    )
    with pytest.raises(StreamingQueryException, match="declared complete"):
        job.consume(source.deliver([(at(99), 99, at(99), 99)]).stream())


def test_watermark_periods_can_span_batches(folder, run, new_inbox):
    events = make_events(9, 3, 4, 5, 6, 7, 9, 1, 1, 12, None)
    source = new_inbox(SCHEMA).deliver(events[:1], events[1:4], events[4:5], events[5:])
    job = OrderedJob(
        PeriodicWatermarks(clock(2), SECOND), BatchOutput(folder / "out"), run
    )
    job.consume(source.stream())
    job.end_input()
    assert sorted(job.output.read().collect()) == [
        (at(0), 3, at(9), at(7), True),
        (at(1), 3, at(7), at(7), False),
        (at(2), 3, at(9), at(7), False),
        (at(3), 1, at(12), at(10), True),
    ]


def test_spark_watermark_evicts_closed_windows_and_flushes_open_windows(
    folder, run, new_inbox, stops
):
    events = make_events(0, 1, 9, 10, 2)
    source = new_inbox(SCHEMA).deliver(events[:3], events[3:4], events[4:])
    job = WatermarkedSums(
        "time", "value", [], 5 * SECOND, 2 * SECOND, BatchOutput(folder / "out"), run
    )
    stops.at_every_step(lambda: job.consume(source.stream()))
    assert row_multiset(job.output.read()) == row_multiset([(at(0), at(5), 2, 1)])
    assert run.checkpoint.read(file_format="statestore").count() == 2

    job.end_input()
    job.end_input()
    assert row_multiset(job.output.read()) == row_multiset(
        [(at(0), at(5), 2, 1), (at(5), at(10), 1, 9), (at(10), at(15), 1, 10)]
    )


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_retrying_interrupted_repair_does_not_double_count_events(
    spark, folder, new_table, stops, steps
):
    result_table = new_table()
    side_output = folder / "late"
    events_df = create_df(spark, make_events(1, 20, 2, 7, -3), SCHEMA)
    late_repair.publish_on_time(
        events_df, clock(2), 5 * SECOND, "value", result_table, side_output
    )
    assert row_multiset(
        result_table.read().select("window_start", "value_sum")
    ) == row_multiset([(at(0), 1), (at(20), 20)])

    assert stops.after(
        steps, lambda: late_repair.repair(result_table, side_output.read(), "value")
    )
    late_repair.repair(result_table, side_output.read(), "value")
    assert sorted(result_table.read().drop("late_sum", "day").collect()) == [
        (at(-5), 1, -3, 1, "inserted"),
        (at(0), 2, 3, 1, "updated"),
        (at(5), 1, 7, 1, "inserted"),
        (at(20), 1, 20, 0, "kept"),
    ]


def test_republishing_requires_new_side_output_and_counts_all_events(
    spark, folder, new_table
):
    result_table = new_table()

    def publish_and_repair(side_output_name, *seconds):
        events_df = create_df(spark, make_events(*seconds), SCHEMA)
        late_repair.publish_on_time(
            events_df,
            clock(2),
            5 * SECOND,
            "value",
            result_table,
            folder / side_output_name,
        )
        late_repair.repair(result_table, (folder / side_output_name).read(), "value")

    publish_and_repair("first", 1, 20, 2)
    with pytest.raises(FileExistsError):
        publish_and_repair("first", 1, 20, 2, 7, -3)
    assert sum(row.event_count for row in result_table.read().collect()) == 3
    publish_and_repair("second", 1, 20, 2, 7, -3)
    assert sum(row.event_count for row in result_table.read().collect()) == 5


def test_delay_must_not_be_negative():
    with pytest.raises(ValueError):
        clock(-1)
