"""Tests that rejected, rerun and interrupted loads neither lose nor duplicate rows."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.helpers import row_multiset, create_df, count_rows_on_disk, scan_metric
from tidehouse.loads import incremental, merges, replay, rules
from tidehouse.loads.incremental import ETL_DATE, Feed
from tidehouse.loads.nightly import run_nightly_load
from tidehouse.loads.rollback import roll_back
from tidehouse.operators import changes, skew
from tidehouse.warehouse.storage import Columnar
from tidehouse.warehouse.table import SchemaMismatch

RUN_DATE = date(2024, 11, 19)
ORDER = "id bigint, name string, modified_time string"
STORED = f"{ORDER}, etl_date string"

OLD_ROW = (1, "old", "20241110")
NEW_ROWS = [(2, "new", "20241117"), (2, "new", "20241117"), (3, None, "20241118")]


@pytest.fixture
def new_feed(spark, new_table):
    def make_feed(
        source=(OLD_ROW, *NEW_ROWS), stored=((*OLD_ROW, "20241110"),), name="orders"
    ):
        target = (
            new_table().fill(create_df(spark, stored, STORED), [ETL_DATE])
            if stored
            else new_table()
        )
        return Feed(name, create_df(spark, source, ORDER), target)

    return make_feed


def add_etl_date(rows, etl_date):
    return [(*row, etl_date) for row in rows]


def list_input_files(table, path_substring=""):
    return {file for file in table.read().inputFiles() if path_substring in file}


@pytest.mark.parametrize("stored_under", ["20241110", "20241118"])
@pytest.mark.parametrize("steps", [1, 2, 3])
def test_interrupted_daily_load_is_atomic_and_completes_on_retry(
    new_feed, stops, steps, stored_under
):
    feed = new_feed(stored=add_etl_date([OLD_ROW], stored_under))
    before = row_multiset(feed.target.read())
    after = row_multiset(
        add_etl_date([OLD_ROW], stored_under) + add_etl_date(NEW_ROWS, "20241118")
    )
    assert stops.after(steps, lambda: incremental.daily_load(feed, RUN_DATE))
    assert row_multiset(feed.target.read()) in (before, after)
    incremental.daily_load(feed, RUN_DATE)
    assert row_multiset(feed.target.read()) == after


def test_daily_load_preserves_existing_files_and_reports_watermark(new_feed):
    feed = new_feed()
    files_before = list_input_files(feed.target)
    result = incremental.daily_load(feed, RUN_DATE)
    assert (result.watermark, row_multiset(result.rows)) == (
        "20241110",
        row_multiset(add_etl_date(NEW_ROWS, "20241118")),
    )
    files_after = list_input_files(feed.target)
    assert incremental.daily_load(feed, RUN_DATE).rows.isEmpty()
    assert files_before < files_after == list_input_files(feed.target)


@pytest.mark.parametrize("latest_day", ["20241112", None])
def test_finds_watermark_in_older_partition_with_data_skipping(new_feed, latest_day):
    history = [
        *add_etl_date([OLD_ROW] * 50, "20241110"),
        (2, "ahead", "20241130", "20241111"),
        (3, "", latest_day, "20241112"),
    ]
    feed = new_feed(stored=history)
    rule = rules.LatestDayAbove(["modified_time"])
    assert feed.watermark(rule) == "20241130"
    assert (
        scan_metric(rule.raising(feed.target.read(), "20241112"), "numOutputRows") <= 2
    )


def test_first_daily_load_creates_table_and_loads_rows_with_non_null_dates(new_feed):
    feed = new_feed([OLD_ROW, (2, "", ""), (3, "undated", None)], stored=None)
    assert incremental.daily_load(feed, RUN_DATE).watermark is None
    assert sorted(row.id for row in feed.target.read().collect()) == [1, 2]


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.withColumnRenamed("name", "Name"),
        lambda df: df.withColumn("id", col("id").cast("int")),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.drop("name"),
    ],
)
def test_schema_mismatch_in_one_source_aborts_all_loads(new_feed, new_table, change):
    valid_feed, other_feed = new_feed(), new_feed()
    feeds = [valid_feed, Feed("changed", change(other_feed.source), other_feed.target)]
    with pytest.raises(SchemaMismatch):
        incremental.numeric_daily_loads(feeds, RUN_DATE)
    with pytest.raises(SchemaMismatch):
        run_nightly_load(feeds, new_table(), RUN_DATE)
    assert valid_feed.target.read().count() == 1


@pytest.mark.parametrize(
    "rule, taken",
    [
        (rules.AnyDayAbove, [1, 3, 4, 5]),
        (rules.LatestDayAbove, [1, 3, 5]),
        (rules.AllDaysBetween, [0, 5]),
    ],
)
def test_watermark_rules_filter_on_two_date_columns(spark, rule, taken):
    date_pairs = [
        ("3", "3"),
        ("1", "4"),
        (None, None),
        ("5", None),
        ("4", "6"),
        ("3", "5"),
    ]
    df = create_df(
        spark,
        [(row_id, *pair) for row_id, pair in enumerate(date_pairs)],
        "id int, a string, b string",
    )
    assert [
        row.id for row in df.filter(rule(["a", "b"], until="5").is_new("3")).collect()
    ] == taken


def test_initial_load_is_idempotent_and_uses_source_schema(new_feed):
    feed = new_feed()
    feed_with_price = Feed(
        "orders", feed.source.withColumn("price", lit(1.5)), feed.target
    )
    for _ in range(2):
        incremental.initial_loads([feed_with_price], run_date=RUN_DATE)
        assert row_multiset(feed.target.read()) == row_multiset(
            [(*OLD_ROW, 1.5, "20241117")]
        )
        assert feed.target.partitions() == [("20241117",)]


@pytest.mark.parametrize("columns", [["*"], ["*", "1.5 AS price"]])
def test_initial_load_keeps_storage_format_and_preserves_data_on_failure(
    spark, new_table, columns
):
    existing_df = create_df(spark, add_etl_date([OLD_ROW], "20241110"), STORED)
    target = (
        new_table()
        .create(existing_df.schema, [ETL_DATE], Columnar("orc"))
        .fill(existing_df)
    )
    source_df = create_df(spark, NEW_ROWS, ORDER).repartition(2).selectExpr(*columns)
    with pytest.raises(SparkRuntimeException):
        incremental.initial_load(
            Feed("failing", source_df.filter("assert_true(id < 3) IS NULL"), target),
            "20241119",
        )
    assert row_multiset(target.read()) == row_multiset(existing_df)
    incremental.initial_load(Feed("orders", source_df, target), "20241119")
    assert row_multiset(target.read().drop("price")) == row_multiset(
        add_etl_date(NEW_ROWS, "20241119")
    )
    assert all(file.endswith(".orc") for file in list_input_files(target))


def test_same_day_rerun_loads_newly_arrived_rows(spark, new_feed):
    feed = new_feed([OLD_ROW])
    rule = rules.AllDaysBetween(["modified_time"], until="20241118")
    incremental.incremental_load(feed, rule, "20241118")
    result = incremental.incremental_load(
        Feed("orders", create_df(spark, NEW_ROWS, ORDER), feed.target), rule, "20241118"
    )
    assert (result.outcome, row_multiset(result.rows)) == (
        "loaded",
        row_multiset(add_etl_date(NEW_ROWS, "20241118")),
    )
    assert feed.target.read().count() == count_rows_on_disk(feed.target) == 5


@pytest.mark.parametrize(
    "stored_under, steps", [("20241110", 1), ("20241110", 3), ("20241118", 4)]
)
def test_interrupted_load_with_inclusive_watermark_resumes_without_reloading(
    new_feed, stops, stored_under, steps
):
    feed = new_feed(stored=add_etl_date([OLD_ROW], stored_under))
    rule = rules.AllDaysBetween(["modified_time"])
    assert stops.after(
        steps, lambda: incremental.incremental_load(feed, rule, "20241118")
    )
    assert incremental.incremental_load(feed, rule, "20241118").outcome == "resumed"
    assert row_multiset(feed.target.read().drop(ETL_DATE)) == row_multiset(
        [OLD_ROW, OLD_ROW, *NEW_ROWS]
    )


def test_interrupted_multi_file_append_loses_no_rows(new_feed, stops, monkeypatch):
    monkeypatch.setattr("tidehouse.warehouse.table.APPENDED_FILE_BYTES", 1)
    feed = new_feed(stored=add_etl_date([OLD_ROW], "20241118"))
    assert stops.after(4, lambda: incremental.daily_load(feed, RUN_DATE))
    feed.target.refresh()
    assert feed.target.read().count() == 2
    incremental.daily_load(feed, date(2024, 11, 20))
    assert row_multiset(feed.target.read()) == row_multiset(
        add_etl_date([OLD_ROW, *NEW_ROWS], "20241118")
    )


def test_numeric_load_skips_loaded_date_until_rolled_back(spark, new_feed, stops):
    feed = new_feed()
    tables = [(feed.target, feed.day_columns)]
    original_files = list_input_files(feed.target)
    for num_rollbacks in (1, 2):
        assert [
            incremental.numeric_daily_loads([feed], RUN_DATE)[0].outcome for _ in "ab"
        ] == ["loaded", "skipped"]
        for _ in range(6):
            assert stops.after(1, lambda: roll_back(tables, "20241110"))
        assert roll_back(tables, "20241110").first()[1:] == (
            1,
            3,
            1,
            "20241118",
            "20241110",
        )
        assert roll_back(tables, "20241110").first()[1:] == (
            0,
            0,
            1,
            "20241110",
            "20241110",
        )
        assert row_multiset(
            spark.table(f"{feed.target.name}_rolled_back")
        ) == row_multiset(add_etl_date(NEW_ROWS, "20241119") * num_rollbacks)
        assert list_input_files(feed.target) == original_files


def test_nightly_load_recovers_from_interruption_at_any_step(
    new_feed, new_table, stops
):
    feeds = [
        new_feed(name="a/b"),
        new_feed(stored=add_etl_date([OLD_ROW], "20241118"), name="c"),
        new_feed([OLD_ROW], name="d"),
    ]
    audit_table = new_table()
    stops.at_every_step(lambda: run_nightly_load(feeds, audit_table, RUN_DATE))
    assert sorted(run_nightly_load(feeds, audit_table, RUN_DATE).collect()) == [
        ("a/b", "20241118", "20241110", "20241118", 3, 4),
        ("c", "20241118", "20241110", "20241118", 3, 4),
        ("d", "20241118", "20241110", "20241110", 0, 1),
    ]
    assert [feed.target.read().count() for feed in feeds] == [4, 4, 1]
    assert {
        row.rows_loaded
        for row in run_nightly_load(feeds, audit_table, date(2024, 11, 20)).collect()
    } == {0}
    assert audit_table.read().count() == 6


@pytest.mark.parametrize("steps", [1, 3])
def test_nightly_load_retried_after_next_run_creates_no_duplicates(
    new_feed, new_table, stops, steps
):
    feed, audit_table = new_feed(), new_table()
    assert stops.after(steps, lambda: run_nightly_load([feed], audit_table, RUN_DATE))
    for run_date in (date(2024, 11, 20), RUN_DATE):
        run_nightly_load([feed], audit_table, run_date)
    assert row_multiset(feed.target.read().drop(ETL_DATE)) == row_multiset(
        [OLD_ROW, *NEW_ROWS]
    )
    assert sum(row.rows_loaded for row in audit_table.read().collect()) == len(NEW_ROWS)


def test_numeric_load_retry_creates_no_duplicates_when_numeric_and_string_order_differ(
    new_feed, stops
):
    source_rows = [OLD_ROW, *NEW_ROWS, (4, "with a time of day", "20241115093000")]
    feeds = [new_feed(source_rows), new_feed(source_rows)]
    assert stops.after(7, lambda: incremental.numeric_daily_loads(feeds, RUN_DATE))
    incremental.numeric_daily_loads(feeds, RUN_DATE)
    assert [row_multiset(feed.target.read().drop(ETL_DATE)) for feed in feeds] == [
        row_multiset(source_rows)
    ] * 2


def test_validated_load_is_idempotent(new_feed, new_table):
    invalid_rows = [(7, "a", None), (8, "b", "20241132"), (9, "c", "20241120")]
    feed = new_feed(
        [OLD_ROW, *NEW_ROWS, *invalid_rows, (10, "today", "20241119")],
        add_etl_date([OLD_ROW, (5, "x", "N/A")], "20241110"),
    )
    quarantine = new_table()
    for _ in range(2):
        incremental.validated_load(feed, quarantine, RUN_DATE)
        assert row_multiset(
            feed.target.read_partition({ETL_DATE: "20241118"})
        ) == row_multiset(add_etl_date(NEW_ROWS, "20241118"))
        assert row_multiset(quarantine.read().select("id", "outcome")) == row_multiset(
            [(7, "missing_day"), (8, "malformed_day"), (9, "future_day")]
        )


def test_lookback_load_appends_only_missing_rows_and_is_idempotent(new_feed):
    feed = new_feed(stored=add_etl_date(NEW_ROWS[1:], "20241118"))
    assert row_multiset(incremental.lookback_load(feed, 7, RUN_DATE)) == row_multiset(
        add_etl_date(NEW_ROWS[:1], "20241118")
    )
    assert incremental.lookback_load(feed, 7, RUN_DATE).isEmpty()
    assert row_multiset(feed.target.read()) == row_multiset(
        add_etl_date(NEW_ROWS, "20241118")
    )


def test_missing_rows_returns_all_duplicates_across_multiple_chunks(spark):
    num_copies = 2 * changes.COPIES_PER_BUNDLE + 7
    source_df, target_df = (
        spark.range(size).select(lit(None).cast("int").alias("same"))
        for size in (num_copies + 5, 5)
    )
    assert changes.missing_rows(source_df, target_df).count() == num_copies


@pytest.mark.parametrize("days_per_step", [1, 2, 31])
def test_backfill_matches_daily_loads_after_interruption(
    new_feed, stops, days_per_step
):
    source_rows = [
        OLD_ROW,
        *NEW_ROWS,
        (4, "padded", "20241116 "),
        (5, "future", "20241119"),
        (6, "undated", None),
    ]
    daily_feed = new_feed(source_rows, stored=None)
    backfill_feed = new_feed(source_rows, stored=None)
    for day in ("20241116", "20241117", "20241118"):
        incremental.incremental_load(
            daily_feed, rules.LatestDayAbove(daily_feed.day_columns, until=day), day
        )

    assert stops.after(
        3, lambda: replay.backfill(backfill_feed, "20241116", "20241118", days_per_step)
    )
    committed_files = list_input_files(backfill_feed.target)
    replay.backfill(backfill_feed, "20241116", "20241118", days_per_step)
    assert row_multiset(backfill_feed.target.read()) == row_multiset(
        daily_feed.target.read()
    )
    assert committed_files and committed_files <= list_input_files(backfill_feed.target)


def test_catch_up_skips_completed_runs(new_feed, stops):
    feed = new_feed()
    stops.at_every_step(lambda: replay.catch_up(feed, "20241117", "20241118"))
    appended_rows = add_etl_date([OLD_ROW, *NEW_ROWS[:2]], "20241117") + add_etl_date(
        NEW_ROWS, "20241118"
    )
    assert row_multiset(replay.catch_up(feed, "20241117", "20241118")) == row_multiset(
        appended_rows
    )
    assert row_multiset(feed.target.read()) == row_multiset(
        add_etl_date([OLD_ROW], "20241110") + appended_rows
    )


def test_reload_overwrites_only_partitions_with_source_rows(new_feed):
    feed = new_feed(
        stored=add_etl_date([OLD_ROW], "20241116") + add_etl_date([OLD_ROW], "20241117")
    )
    incremental.daily_load(feed, RUN_DATE)
    unchanged_files = list_input_files(feed.target, "=20241116")
    for _ in range(2):
        replay.reload_days(feed, "20241116", "20241118")
        assert row_multiset(feed.target.read()) == row_multiset(
            add_etl_date([OLD_ROW], "20241116") + [(*row, row[2]) for row in NEW_ROWS]
        )
    assert unchanged_files < list_input_files(feed.target)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_upsert_is_atomic(spark, new_table, stops, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    current_table = new_table()
    initial_rows = [OLD_ROW, (2, "stale", "20241101")]
    merges.build_current(
        current_table, create_df(spark, initial_rows, ORDER), ["id"], ["modified_time"]
    )

    def upsert():
        merges.upsert_current(
            current_table, create_df(spark, NEW_ROWS, ORDER), ["id"], ["modified_time"]
        )

    assert stops.after(1, upsert)
    assert row_multiset(current_table.read()) == row_multiset(initial_rows)
    assert stops.after(2, upsert)
    assert row_multiset(current_table.read()) == row_multiset([OLD_ROW, *NEW_ROWS[1:]])
    upsert()
    assert row_multiset(current_table.read()) == row_multiset([OLD_ROW, *NEW_ROWS[1:]])


def test_current_table_can_be_rebuilt_after_upsert(spark, new_table):
    current_table = new_table()
    for job, rows in [
        (merges.build_current, NEW_ROWS),
        (merges.upsert_current, NEW_ROWS),
        (merges.build_current, [OLD_ROW]),
    ]:
        job(current_table, create_df(spark, rows, ORDER), ["id"], ["modified_time"])
    assert row_multiset(current_table.read()) == row_multiset([OLD_ROW])


@pytest.mark.parametrize("steps", [2, 4, 5])
def test_snapshot_merge_logs_each_change_once(spark, new_table, stops, steps):
    initial_rows = [OLD_ROW, (2, None, None), (3, "gone", None)]
    snapshot_rows = [OLD_ROW, (2, "", None), (4, None, None)]
    current_table = new_table()
    change_log = new_table()
    merges.build_current(
        current_table, create_df(spark, initial_rows, ORDER), ["id"], []
    )

    def merge():
        return merges.merge_snapshot(
            current_table, create_df(spark, snapshot_rows, ORDER), change_log, ["id"]
        )

    assert stops.after(steps, merge)
    assert row_multiset(current_table.read()) in (
        row_multiset(initial_rows),
        row_multiset(snapshot_rows),
    )
    merge()
    assert merge().isEmpty()
    assert row_multiset(current_table.read()) == row_multiset(snapshot_rows)
    assert row_multiset(change_log.read().select("id", "action")) == row_multiset(
        [(2, "update"), (3, "delete"), (4, "insert")]
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_late_arriving_change_splits_existing_scd2_version(
    spark, new_table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    history_table = new_table()
    late_rows = [(1, "b", "20241105"), (1, "x", "N/A")]
    for rows in (
        [(1, "a", "20241101"), (1, "c", "20241109"), (2, None, "20241101")],
        late_rows,
        late_rows,
    ):
        merges.merge_history(
            history_table, create_df(spark, rows, ORDER), ["id"], "modified_time"
        )
    assert sorted(history_table.read().collect()) == [
        (1, "20241101", "20241105", 1, "a"),
        (1, "20241105", "20241109", 2, "b"),
        (1, "20241109", None, 3, "c"),
        (2, "20241101", None, 1, None),
    ]


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_interrupted_deduplication_loses_no_distinct_rows(new_feed, stops, steps):
    table = new_feed(
        stored=add_etl_date([OLD_ROW], "1")
        + add_etl_date([OLD_ROW, *NEW_ROWS], "2")
        + add_etl_date(NEW_ROWS, "3")
    ).target
    unchanged_files = list_input_files(table, "etl_date=1")
    assert stops.after(steps, lambda: merges.remove_repeats(table))
    assert row_multiset(table.read().drop(ETL_DATE)).keys() == {OLD_ROW, *NEW_ROWS}

    merges.remove_repeats(table)
    assert row_multiset(table.read()) == row_multiset(
        add_etl_date([OLD_ROW], "1") + add_etl_date(NEW_ROWS[1:], "2")
    )
    assert table.partitions() == [("1",), ("2",)]
    files_after_dedup = list_input_files(table)
    merges.remove_repeats(table)
    assert unchanged_files < files_after_dedup == list_input_files(table)
