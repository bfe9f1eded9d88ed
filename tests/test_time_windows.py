"""Tests for tumbling, sliding and session windows, and their streaming upserts into summary tables."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

from tests.helpers import at, row_multiset, create_df, scan_metric
from tidehouse.functions import aggregates as agg
from tidehouse.functions.days import day_and_hour_of, day_of
from tidehouse.functions.times import SECOND
from tidehouse.operators.sessions import SessionWindows
from tidehouse.operators.time_windows import TimeWindows, roll_up
from tidehouse.streaming.summary_tables import SummaryTable
from tidehouse.streaming.wall_clock import ProcessingTimeWindows, with_processing_time

SCHEMA = "key string, time timestamp_ntz, value int"
DAY = 86_400


def make_events(*seconds, key="k"):
    return [(key, at(second), int(second)) for second in seconds]


def total():
    return {"total": agg.total("value")}


def test_sliding_window_sums(spark):
    windows = TimeWindows("time", 10 * SECOND, total(), slide=2 * SECOND)
    rows = sorted(
        windows.over(create_df(spark, make_events(*range(10)), SCHEMA)).collect()
    )
    assert [row.total for row in rows] == [1, 6, 15, 28, 45, 44, 39, 30, 17]


def test_window_size_need_not_be_multiple_of_slide(spark):
    seconds = range(-7, 20)
    result_df = TimeWindows("time", 10 * SECOND, total(), slide=4 * SECOND).over(
        create_df(spark, make_events(*seconds), SCHEMA)
    )
    expected = [
        (
            at(start),
            at(start + 10),
            sum(second for second in seconds if start <= second < start + 10),
        )
        for start in range(-16, 20, 4)
    ]
    assert row_multiset(result_df) == row_multiset(expected)


def test_session_gap_is_inclusive(spark):
    events_df = create_df(spark, make_events(0, 5, 15, 24, 34.000001), SCHEMA)
    sessions_df = SessionWindows("time", 10 * SECOND, total()).over(events_df)
    assert sorted(sessions_df.collect()) == [
        (at(0), at(34), 44),
        (at(34.000001), at(44.000001), 34),
    ]


def test_filter_on_session_bounds_does_not_split_sessions(spark):
    sessions_df = SessionWindows("time", 10 * SECOND, total()).over(
        create_df(spark, make_events(100, 109, 118), SCHEMA)
    )
    assert sessions_df.filter(F.second("session_start") > 40).isEmpty()


def test_session_continues_after_time_bucket_spanning_midnight(spark):
    events_df = create_df(spark, make_events(DAY - 1, DAY + 10, DAY + 23), SCHEMA)
    sessions_df = SessionWindows("time", 13 * SECOND, {"events": agg.count()}).over(
        events_df
    )
    assert sessions_df.collect() == [(at(DAY - 1), at(DAY + 36), 3)]


@pytest.mark.parametrize("period_of", [day_of, day_and_hour_of])
@pytest.mark.parametrize("gap", [7, 3_600, DAY, 3 * DAY])
def test_sessions_span_period_boundaries(spark, gap, period_of):
    rng = random.Random(gap)
    seconds = [DAY - 20 * gap]
    for _ in range(80):
        seconds.append(
            seconds[-1] + rng.choice([0, 1, gap // 2, gap, gap, gap, gap + 1])
        )
    expected_sessions = []
    for second in seconds:
        if not expected_sessions or second - expected_sessions[-1][-1] > gap:
            expected_sessions.append([])
        expected_sessions[-1].append(second)

    events_df = create_df(
        spark, make_events(*seconds) + make_events(*seconds, key=None), SCHEMA
    )
    sessions_df = SessionWindows(
        "time", gap * SECOND, total(), ["key"], period_of
    ).over(events_df)
    assert row_multiset(sessions_df) == row_multiset(
        (key, at(session[0]), at(session[-1] + gap), sum(session))
        for session in expected_sessions
        for key in ("k", None)
    )


def test_late_event_merges_stored_sessions(new_table, run, new_inbox):
    source = new_inbox(SCHEMA).deliver(make_events(100, 120, DAY - 8, DAY + 8))
    sessions = SummaryTable(
        SessionWindows("time", 10 * SECOND, {"events": agg.count()}), new_table()
    )
    sessions.consume(source.stream(), run)
    assert sessions.read().count() == 4
    sessions.consume(source.deliver(make_events(110, DAY)).stream(), run)
    assert sorted(sessions.read().collect()) == [
        (at(100), at(130), 3),
        (at(DAY - 8), at(DAY + 18), 3),
    ]


@pytest.mark.parametrize("kind", ["sliding", "session"])
def test_plain_sql_reads_final_windows_spanning_periods_and_batches(
    spark, new_table, run, new_inbox, stops, kind
):
    hour = 3_600 * SECOND
    windows = {
        "sliding": TimeWindows(
            "time", hour, total(), ["key"], hour / 2, day_and_hour_of
        ),
        "session": SessionWindows("time", hour, total(), ["key"], day_and_hour_of),
    }[kind]
    batches = [
        make_events(3_000, 6_500, 10_000, 13_500, 20_000, 90_000),
        make_events(9_000),
        make_events(16_800, 100),
    ]
    source = new_inbox(SCHEMA).deliver(*batches)
    summary = SummaryTable(windows, new_table())
    while stops.after(2, lambda: summary.consume(source.stream(), run)):
        pass
    stored_df = spark.sql(f"SELECT * EXCEPT (period) FROM {summary.table.name}")
    assert row_multiset(stored_df) == row_multiset(
        windows.over(create_df(spark, sum(batches, []), SCHEMA))
    )


def test_time_filter_prunes_partitions(new_table, run, new_inbox):
    summary = SummaryTable(TimeWindows("time", 5 * SECOND, total()), new_table())
    summary.consume(
        new_inbox(SCHEMA)
        .deliver(make_events(1, DAY, DAY + 5, DAY + 10, 2 * DAY))
        .stream(),
        run,
    )
    filtered_df = summary.read(since=at(DAY + 5), until=at(DAY + 10))
    assert scan_metric(filtered_df, "numPartitions") == 1
    assert [row.total for row in filtered_df.collect()] == [DAY + 5]


def test_events_are_counted_exactly_once_after_interruption_at_any_step(
    spark, new_table, run, new_inbox, stops
):
    batches = [make_events(1, DAY + 1), [], make_events(2, DAY + 2, 2 * DAY)]
    source = new_inbox(SCHEMA).deliver(*batches)
    windows = TimeWindows("time", 5 * SECOND, total(), ["key"])
    summary = SummaryTable(windows, new_table())
    stops.at_every_step(lambda: summary.consume(source.stream(), run))
    assert row_multiset(summary.read()) == row_multiset(
        windows.over(create_df(spark, sum(batches, []), SCHEMA))
    )


def test_batch_rewrites_only_affected_partitions_and_expires_old_versions(
    new_table, run, new_inbox, tmp_path
):
    source = new_inbox(SCHEMA).deliver(make_events(1, DAY), *[make_events(DAY)] * 3)
    summary = SummaryTable(
        TimeWindows("time", 5 * SECOND, total()), new_table(), versions_kept=2
    )
    summary.consume(source.stream(), run)
    assert sorted(row.total for row in summary.read().collect()) == [1, 4 * DAY]
    partition_dirs = sorted(
        path.name for path in tmp_path.glob("warehouse/**/period=*")
    )
    assert partition_dirs == ["period=19700101", "period=19700102", "period=19700102"]


def test_summary_table_supports_hourly_partitions(new_table, run, new_inbox):
    source = new_inbox(SCHEMA).deliver(make_events(1, 3_600))
    summary = SummaryTable(
        TimeWindows("time", 5 * SECOND, total(), period_of=day_and_hour_of), new_table()
    )
    summary.consume(source.stream(), run)
    first_hour_dir = summary.table.partition_folder(("1970010100",))
    summary.consume(source.deliver(make_events(3_601)).stream(), run)
    assert summary.table.partition_folder(("1970010100",)) == first_hour_dir
    assert sorted(row.total for row in summary.read().collect()) == [1, 7_201]


def test_window_elements_accumulate_across_batches(new_table, run, new_inbox):
    summary = SummaryTable(
        TimeWindows("time", 5 * SECOND, {"all": agg.elements("value")}), new_table()
    )
    summary.consume(
        new_inbox(SCHEMA).deliver(make_events(3, 1), make_events(1, 2)).stream(), run
    )
    assert summary.read().select(sort_array("all.value")).first()[0] == [1, 1, 2, 3]


def test_every_batch_gets_its_own_processing_time(new_table, run, new_inbox):
    source = new_inbox(SCHEMA).deliver(make_events(1, 2), make_events(4))
    window_size = timedelta(milliseconds=2)
    summary = SummaryTable(
        ProcessingTimeWindows(
            total(), window_size, window_size / 2, gap=timedelta(hours=1)
        ),
        new_table(),
    )
    summary.consume(with_processing_time(source.stream()), run)
    assert row_multiset(summary.read().select("window_kind", "total")) == row_multiset(
        [
            ("tumbling", 3),
            ("tumbling", 4),
            *[("sliding", 3), ("sliding", 4)] * 2,
            ("session", 7),
        ]
    )


def test_roll_up_requires_coarser_grain_to_be_multiple_of_finer_grain(spark):
    windows_df = TimeWindows("time", 7 * SECOND, total()).over(
        create_df(spark, [], SCHEMA)
    )
    with pytest.raises(ValueError, match="multiple"):
        roll_up(windows_df, {"7s": 7 * SECOND, "minute": 60 * SECOND}, total())
