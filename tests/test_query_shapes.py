"""Tests that physical plans include the optimizations needed to scale to large tables."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import coalesce, col, when

from tests.helpers import row_multiset, physical_plan, scan_metric
from tidehouse.operators import mall_log, skew
from tidehouse.plans import logs, operations, orders, partitions, watermarks


def test_single_day_read_prunes_other_partitions(spark, data_dirs):
    assert (
        scan_metric(
            partitions.partition_read(spark, data_dirs["generated"]), "numPartitions"
        )
        == 1
    )


def test_watermark_filter_is_pushed_down_to_source_scan(spark, data_dirs):
    assert "GreaterThan(modified_time," in physical_plan(
        orders.order_load_preview(spark, data_dirs["generated"])
    )


def test_high_watermarks_read_only_day_columns(spark, data_dirs):
    plan = physical_plan(operations.high_watermarks(spark, data_dirs["odd"]))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schemas) == 5
    assert not any("name:" in schema or "id:" in schema for schema in schemas)


def test_global_running_aggregate_shuffles_events_once_by_slice(spark, data_dirs):
    plan = physical_plan(watermarks.watermark_trace(spark, data_dirs["generated"]))
    assert plan.count("Exchange shufflepartitionidpassthrough") == 1
    assert "reading" not in plan
    event_windows = [
        line
        for line in plan.splitlines()
        if "Window [" in line and "arrival_time" in line
    ]
    assert len(event_windows) == 1 and "windowspecdefinition(_slice" in event_windows[0]


def test_late_event_detection_does_not_shuffle_or_sort_events(spark, data_dirs):
    plan = physical_plan(watermarks.watermark_delay_sweep(spark, data_dirs["odd"]))
    first_aggregate_subplan = plan[plan.rindex("HashAggregate") :]
    assert "BroadcastHashJoin" in first_aggregate_subplan
    assert not re.search(r"Sort |Window |\bExchange ", first_aggregate_subplan)


def test_top_items_limit_is_applied_before_shuffle(spark, data_dirs):
    views_df = mall_log.item_views(
        spark.read.parquet(f"{data_dirs['odd']}/mall_log.parquet")
    )
    plan = physical_plan(
        mall_log.TopItems(timedelta(hours=1), timedelta(minutes=10), 5).over(views_df)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_decoding_avoids_python_udfs_and_reparsing_json_in_filters(spark, data_dirs):
    plan = physical_plan(logs.log_user_sessions(spark, data_dirs["odd"]))
    assert "Python" not in plan
    assert not [
        line for line in plan.splitlines() if "Filter " in line and "from_json" in line
    ]
    assert "from_json" in plan


def test_decoding_codegen_stays_below_jit_method_size_limit(spark, data_dirs, capsys):
    log_df = spark.read.parquet(f"{data_dirs['odd']}/mall_log.parquet")
    mall_log.build_hourly_rows(
        mall_log.decode(log_df, *mall_log.DETAIL_FIELDS)
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_changed_keys_are_broadcast_only_within_threshold(spark, monkeypatch):
    existing_df = spark.range(1000)
    changed_df = spark.range(10)
    affected_df, unaffected_df = skew.split_by_keys(existing_df, changed_df, ["id"])
    assert (affected_df.count(), unaffected_df.count()) == (10, 990)
    assert "Exchange hashpartitioning" not in physical_plan(unaffected_df)

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    affected_df, unaffected_df = skew.split_by_keys(existing_df, changed_df, ["id"])
    assert (affected_df.count(), unaffected_df.count()) == (1000, 0)
    assert "Broadcast" not in physical_plan(affected_df)


@pytest.mark.parametrize(
    "broadcast_bytes, join",
    [
        (100, r"Join \[key#\d+L, _salt#\d+L\].*LeftOuter"),
        (skew.BROADCAST_BYTES, r"BroadcastHashJoin \[key#\d+L\]"),
    ],
)
def test_lookup_join_is_salted_unless_dimension_fits_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, -col("id"))
    fact_df = spark.range(3000).withColumn("key", join_key)
    joined_df = skew.Lookup(
        spark.range(10).selectExpr("id AS key", "id * 2 AS double"), "key"
    ).attach(fact_df, ["id"])
    assert re.search(join, physical_plan(joined_df))
    assert row_multiset(joined_df.select("double")) == {(14,): 1000, (None,): 2000}


def test_learned_delay_join_salts_hot_sources(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    plan = physical_plan(watermarks.learned_source_delays(spark, data_dirs["odd"]))
    assert re.search(r"Join \[source_id#\d+L, _salt#\d+L\].*LeftOuter", plan)


def test_finds_hot_keys_among_rare_keys_across_partitions(spark):
    id_col = col("id")
    key = (
        when(id_col < 1000, "first")
        .when(id_col % 100 == 1, "too rare")
        .when(id_col % 50 == 0, "spread")
    )
    df = spark.range(100_000, numPartitions=9).select(
        coalesce(key, id_col.cast("string")).alias("key")
    )
    assert row_multiset(skew.find_hot_keys(df, "key", 0.01)) == row_multiset(
        [("first", 1000, 100_000), ("spread", 1980, 100_000)]
    )
