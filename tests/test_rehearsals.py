"""Tests that plans run in multiple bounded micro-batches and clean up their temporary databases."""

import pytest

from tests.helpers import row_multiset
from tidehouse.plans import count_windows, logs, orders, watermarks, workspace
from tidehouse.streaming.ordered import OrderedJob


@pytest.mark.parametrize(
    "plan",
    [
        watermarks.event_time_window_sum,
        count_windows.keyed_sliding_count_window,
        logs.global_window_trigger,
    ],
)
def test_replay_in_bounded_batches_matches_single_batch(
    spark, data_dirs, monkeypatch, plan
):
    batch_sizes = []
    original_process = OrderedJob._process
    monkeypatch.setattr(
        OrderedJob,
        "_process",
        lambda *args: batch_sizes.append(args[1].count()) or original_process(*args),
    )
    monkeypatch.setattr(workspace, "MIN_BATCHES", 1)
    single_batch_rows = row_multiset(plan(spark, data_dirs["odd"]))
    [total_events] = batch_sizes

    monkeypatch.setattr(
        workspace,
        "BATCH_EVENTS_PER_CORE",
        max(64 // spark.sparkContext.defaultParallelism, 1),
    )
    assert row_multiset(plan(spark, data_dirs["odd"])) == single_batch_rows
    assert len(batch_sizes) > 2 and sum(batch_sizes[1:]) == total_events


def test_rehearsal_drops_temporary_databases(spark, data_dirs):
    databases_before = row_multiset(spark.sql("SHOW DATABASES"))
    with workspace.rehearsal(spark):
        assert not orders.order_current_upsert(spark, data_dirs["odd"]).isEmpty()
    assert row_multiset(spark.sql("SHOW DATABASES")) == databases_before
