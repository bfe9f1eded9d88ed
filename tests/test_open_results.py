"""Tests that plans with approximate, random or clock-dependent results stay within their expected bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import mean, quantiles

import pytest

from tests.helpers import row_multiset, connect, create_df
from tidehouse.operators.delays import WatermarkDelayModel
from tidehouse.plans import logs, operations, orders, time_windows, watermarks
from tidehouse.plans.common_sql import READINGS_CTE
from tidehouse.plans.logs_sql import LOG_HOURLY_INGEST
from tidehouse.plans.watermarks_sql import build_lateness_ctes
from tidehouse.plans.workspace import DAY_COLUMNS
from tidehouse.sources.seed import generate_seed_rows

DELAYS_SQL = """
SELECT source_id, arrival_time >= '2024-11-18',
    least(60000, greatest(0, date_diff('microsecond', event_time, arrival_time) / 1000))
FROM number_events WHERE source_id IS NOT NULL AND event_time IS NOT NULL
"""


def fetch(data_dir, query):
    return connect(data_dir).execute(query).fetchall()


def assert_is_quantile(value, sorted_values, probability, tolerance):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank, "the estimate is not one of the values"
    assert lower_rank <= (probability + tolerance) * len(sorted_values) + 1
    assert upper_rank >= (probability - tolerance) * len(sorted_values) - 1


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    delays_by_hour = dict(
        fetch(
            data_dir,
            """SELECT date_trunc('hour', arrival_time),
                list_sort(list(date_diff('microsecond', event_time, arrival_time)))
            FROM number_events WHERE event_time IS NOT NULL GROUP BY ALL""",
        )
    )
    hourly_rows = watermarks.event_delay_quantiles(spark, data_dir).collect()
    assert sorted(row.hour_start for row in hourly_rows) == sorted(delays_by_hour)
    for row in hourly_rows:
        sorted_delays = delays_by_hour[row.hour_start]
        assert (row.event_count, row.max_us) == (len(sorted_delays), sorted_delays[-1])
        for value, probability in [
            (row.p50_us, 0.5),
            (row.p95_us, 0.95),
            (row.p99_us, 0.99),
        ]:
            assert_is_quantile(value, sorted_delays, probability, 0.002)


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT grain, date_trunc(grain, event_time), count(*), count(DISTINCT msg_key)
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM ({LOG_HOURLY_INGEST}))
        WHERE msg_key IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(logs.log_active_users(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimated_users), (*_, exact_users) in zip(estimated, exact):
        assert abs(estimated_users - exact_users) <= 0.05 * exact_users


def test_spark_watermark_counts_all_on_time_events(spark, data_dir):
    reference_rows = fetch(
        data_dir,
        f"""WITH {build_lateness_ctes(5, 2, "source_id IS NOT NULL")}
        SELECT source_id, window_start, window_end,
            coalesce(list(value) FILTER (NOT late), []), coalesce(list(value) FILTER (late), [])
        FROM judged GROUP BY ALL""",
    )
    rows = watermarks.keyed_watermark_window(spark, data_dir).collect()
    actual_by_window = {row[:3]: row[3:] for row in rows}
    assert len(actual_by_window) == len(rows)
    for *window_key, on_time_values, late_values in reference_rows:
        allowed_aggregates = {(len(on_time_values), sum(on_time_values))}
        for value in late_values:
            allowed_aggregates |= {
                (count + 1, total + value) for count, total in allowed_aggregates
            }
        assert actual_by_window.pop(tuple(window_key), (0, 0)) in allowed_aggregates
    assert not actual_by_window


def test_load_preview_returns_new_rows_and_count(spark, data_dir):
    [(watermark,)] = fetch(data_dir, "SELECT max(modified_time) FROM ods_order")
    source_rows = fetch(data_dir, "FROM order_table WHERE modified_time IS NOT NULL")
    new_rows = [row for row in source_rows if watermark is None or row[2] > watermark]
    preview_rows = orders.order_load_preview(spark, data_dir).collect()
    assert len(preview_rows) == min(20, len(new_rows))
    assert row_multiset([row[:3] for row in preview_rows]) <= row_multiset(new_rows)
    assert {row[3:] for row in preview_rows} <= {(watermark, len(new_rows))}


def test_wall_clock_windows_include_all_readings_at_processing_time(spark, data_dir):
    [(count, total)] = fetch(
        data_dir,
        f"WITH {READINGS_CTE} SELECT count(*), coalesce(sum(value), 0) FROM readings",
    )
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = time_windows.wall_clock_windows(spark, data_dir).collect()
    ended_at = datetime.now(timezone.utc).replace(tzinfo=None)
    for kind, windows_per_event in [("tumbling", 1), ("sliding", 5), ("session", 1)]:
        windows = [row for row in rows if row.window_kind == kind]
        assert sum(row.event_count for row in windows) == count * windows_per_event
        assert sum(row.reading_sum for row in windows) == total * windows_per_event
    assert all(row.event_count < count for row in rows if row.window_kind == "tumbling")
    assert all(
        row.window_start <= ended_at and started_at < row.window_end for row in rows
    )


def test_learned_delay_metrics_match_source_data(spark, data_dir):
    train_delays = defaultdict(list)
    test_delays = defaultdict(list)
    for source, is_held_out, delay in fetch(data_dir, DELAYS_SQL):
        (test_delays if is_held_out else train_delays)[source].append(delay)
    rows = watermarks.learned_source_delays(spark, data_dir).collect()
    assert sorted(row.source_id for row in rows) == sorted(test_delays)
    for source, train_events, test_events, wait_ms, covered_events in rows:
        assert (train_events, test_events) == (
            len(train_delays[source]),
            len(test_delays[source]),
        )
        assert 0 <= wait_ms <= 60_000
        assert covered_events == sum(delay <= wait_ms for delay in test_delays[source])


def test_learned_delays_outperform_global_baseline_on_held_out_events(spark, data_dirs):
    delays = fetch(data_dirs["generated"], DELAYS_SQL)
    test_delays = [
        (source, delay) for source, is_held_out, delay in delays if is_held_out
    ]
    global_delay = quantiles(
        [delay for _, is_held_out, delay in delays if not is_held_out], n=20
    )[-1]
    rows = watermarks.learned_source_delays(spark, data_dirs["generated"]).collect()
    learned_delays = {row.source_id: row.wait_ms for row in rows}

    def quantile_loss(actual, predicted):
        return (
            0.95 * (actual - predicted)
            if actual > predicted
            else 0.05 * (predicted - actual)
        )

    assert (
        0.90
        <= mean(delay <= learned_delays[source] for source, delay in test_delays)
        <= 0.99
    )
    learned_loss = sum(
        quantile_loss(delay, learned_delays[source]) for source, delay in test_delays
    )
    assert learned_loss <= 0.9 * sum(
        quantile_loss(delay, global_delay) for _, delay in test_delays
    )


def test_unseen_source_falls_back_to_global_delay(spark):
    def create_events_df(*delays_by_source):
        start = datetime(2024, 11, 16)
        rows = [
            (source, start, start + timedelta(milliseconds=delay))
            for source, delay in delays_by_source
        ]
        return create_df(
            spark, rows, "source bigint, sent timestamp_ntz, received timestamp_ntz"
        )

    model = WatermarkDelayModel("source", "sent", "received")
    learned_delays = model.fit(create_events_df((1, 100), (1, 100), (None, 9_000)))
    assert row_multiset(
        model.evaluate(learned_delays, create_events_df((2, -5), (2, 100), (2, 10**7)))
    ) == row_multiset([(2, 0, 3, 100.0, 2)])
    assert row_multiset(
        model.evaluate(model.fit(create_events_df()), create_events_df((2, 10**7)))
    ) == row_multiset([(2, 0, 1, 60_000.0, 1)])


def test_seed_tables_have_expected_size_names_and_date_range(spark, data_dir):
    rows = operations.seed_source_tables(spark, data_dir).collect()
    for source in ("order1_table", "order2_table", "order3_table", "coupon_use"):
        names = [name for (name,) in fetch(data_dir, f"SELECT name FROM {source}")]
        seed_rows = [row for row in rows if row.source_table == source]
        assert sorted(row.id for row in seed_rows) == list(range(1, len(names) + 1))
        assert {row.name for row in seed_rows} <= set(names) - {None}
        for column in ("modified_time", "get_time", "used_time", "pay_time"):
            if column in DAY_COLUMNS[source]:
                assert all("20241021" <= row[column] <= "20250107" for row in seed_rows)
            else:
                assert all(row[column] is None for row in seed_rows)


def test_seed_rows_depend_on_seed_but_not_partitioning(spark):
    names_df = create_df(spark, [(f"name {i}",) for i in range(50)], "name string")

    def collect_seed_rows(df, seed):
        return sorted(
            generate_seed_rows(
                df, 30_000, ["a", "b"], date(2024, 11, 19), seed
            ).collect()
        )

    rows = collect_seed_rows(names_df, "1")
    assert (
        rows
        == collect_seed_rows(names_df.repartition(7), "1")
        != collect_seed_rows(names_df, "2")
    )
    assert len({row.name for row in rows}) == 50
    day_offsets = [
        (date.fromisoformat(row.a) - date(2024, 11, 19)).days for row in rows
    ]
    assert (min(day_offsets), max(day_offsets)) == (-29, 49)
    assert mean(day_offsets) == pytest.approx(10, abs=0.5)
    assert mean(row.a == row.b for row in rows) < 0.03


def test_seed_rows_have_null_names_when_source_names_are_null(spark):
    seed_df = generate_seed_rows(
        create_df(spark, [(None,)], "name string"), 3, [], date(2024, 11, 19), "1"
    )
    assert row_multiset(seed_df) == row_multiset([(1, None), (2, None), (3, None)])
