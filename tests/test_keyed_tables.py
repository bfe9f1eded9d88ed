"""Tests for keyed tables: correctness against a dict reference model, and write amplification."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.helpers import row_multiset, create_df, count_rows_on_disk
from tidehouse.loads import merges
from tidehouse.warehouse.keyed import DELETED_COLUMN, KeyedTable

CHANGE_SCHEMA = f"id bigint, value int, {DELETED_COLUMN} boolean"


def test_writes_and_layer_compaction_are_atomic(spark, new_table, stops):
    table = KeyedTable(new_table(), ["id"], max_layers=2).create(
        create_df(spark, [], CHANGE_SCHEMA).schema[:2]
    )
    rng, expected = random.Random(0), {}
    for batch_id, steps in enumerate([1, 2, 3, 4, 5, 6, 5, 4]):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, *range(8)], 4)
        ]
        before = row_multiset(expected.items())
        write = partial(
            table.write, create_df(spark, changes, CHANGE_SCHEMA), f"change-{batch_id}"
        )
        expected |= {key: value for key, value, _ in changes}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, batch_id, True) not in changes
        }
        stops.after(steps, write)
        assert row_multiset(spark.sql(f"SELECT * FROM {table.table.name}")) in (
            before,
            row_multiset(expected.items()),
        )
        write()
        assert row_multiset(table.read()) == row_multiset(expected.items())
    assert len(table.layers.partitions()) <= 3


@pytest.mark.parametrize(
    "job, written", [("upsert", 1), ("snapshot", 1), ("history", 2)]
)
def test_merge_writes_only_changed_rows(spark, new_table, job, written):
    table = new_table()
    initial_df = spark.range(5000).withColumn("day", lit("20241101"))
    updated_df = initial_df.withColumn(
        "day", when(col("id") == 7, "20241102").otherwise(col("day"))
    )
    merge = {
        "upsert": lambda df: merges.upsert_current(table, df, ["id"], ["day"]),
        "snapshot": lambda df: merges.merge_snapshot(table, df, new_table(), ["id"]),
        "history": lambda df: merges.merge_history(table, df, ["id"], "day"),
    }[job]
    merge(initial_df)
    initial_files = set(table.read().inputFiles())
    merge(updated_df.filter("id = 7") if job == "upsert" else updated_df)
    assert initial_files < set(table.read().inputFiles())
    assert count_rows_on_disk(KeyedTable(table, ["id"]).layers) == 5000 + written


def test_compacts_small_layers_without_rewriting_large_base(spark, new_table):
    table = KeyedTable(new_table(), ["id"], max_layers=2).create(spark.range(0).schema)
    table.write(spark.range(50_000))
    base_files = set(table.read().inputFiles())
    for key in range(3):
        table.write(spark.range(key, key + 1).withColumn(DELETED_COLUMN, lit(True)))
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.layers.partitions()) <= 3
    )
    assert table.read().agg(F.min("id"), count("*")).first() == (3, 49_997)


@pytest.mark.parametrize("sizes", [(1, 10, 1000, 30_000), (90_000, 30_000, 1000, 1)])
def test_compaction_is_triggered_by_layer_count_not_size(spark, new_table, sizes):
    table = KeyedTable(new_table(), ["id"], max_layers=2).create(spark.range(0).schema)
    for size, num_partitions in zip(sizes, [1, 2, 3, 2]):
        table.write(spark.range(size))
        assert len(table.layers.partitions()) == num_partitions
    assert table.read().count() == max(sizes)


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_compaction_keeps_only_latest_rows_after_interruption(
    spark, new_table, stops, steps
):
    table = KeyedTable(new_table(), ["id"]).create(
        create_df(spark, [], CHANGE_SCHEMA).schema[:2]
    )
    table.write(
        create_df(
            spark, [(1, 0, False), (2, 0, False), (None, 0, False)], CHANGE_SCHEMA
        )
    )
    table.write(
        create_df(spark, [(2, 1, True), (None, 1, False), (3, 1, False)], CHANGE_SCHEMA)
    )
    expected = row_multiset([(1, 0), (None, 1), (3, 1)])
    assert stops.after(steps, table.compact)
    assert row_multiset(table.read()) == expected
    table.compact()
    assert (
        row_multiset(table.read())
        == row_multiset(table.layers.read().select("id", "value"))
        == expected
    )
    assert len(table.layers.partitions()) == 1


def test_upsert_rejects_non_keyed_table(spark, new_table):
    with pytest.raises(ValueError, match="plain table"):
        merges.upsert_current(
            new_table().fill(spark.range(1)), spark.range(1), ["id"], []
        )
