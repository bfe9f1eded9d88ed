"""Tests for JDBC reads and writes against an embedded, in-process database."""

import operator

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import row_multiset, create_df, physical_plan, scan_metric
from tests.odd_tables import SOURCE_DAYS
from tidehouse.functions import days
from tidehouse.loads.incremental import Feed
from tidehouse.loads.rules import NumberAbove
from tidehouse.sources.jdbc import Database, DatabaseTable, embedded_database

SCHEMA = "id bigint, day string"
DAY_TYPE = {"day": "VARCHAR(40)"}
COMPARISONS = {
    days.after: operator.gt,
    days.since: operator.ge,
    days.before: operator.lt,
    days.until: operator.le,
}


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "bound", ["20241117", "20241117 ", "20241116\t", "", "it's", "～"]
)
def test_days_compare_by_code_point_despite_database_padding(spark, database, bound):
    values = [*SOURCE_DAYS, "😀", "20241117  "]
    database.overwrite(
        create_df(spark, enumerate(values), SCHEMA), "days", {"day": "VARCHAR(40)"}
    )
    for predicate, compare in COMPARISONS.items():
        actual_df = (
            database.read("days").filter(predicate(col("day"), bound)).select("day")
        )
        assert row_multiset(actual_df) == row_multiset(
            [(day,) for day in values if day is not None and compare(day, bound)]
        )


def test_incremental_filter_is_pushed_down(spark, database):
    df = create_df(
        spark, enumerate(["20241116", "20241117", "20241117", "20241118"]), SCHEMA
    )
    database.overwrite(df, "days", {"day": "VARCHAR(8)"})
    new_df = database.read("days", split_by="id").filter(
        days.after(col("day"), "20241117")
    )
    assert "GreaterThan(day,20241117)" in physical_plan(new_df)
    assert scan_metric(new_df, "numOutputRows") == 1


def test_locale_based_collation_does_not_drop_rows(spark):
    rows = [(1, "?"), (2, "2024?"), (3, "20241116"), (4, "2024-11-30")]
    with embedded_database(
        spark, "territory=en_US;collation=TERRITORY_BASED"
    ) as database:
        database.overwrite(
            create_df(spark, rows, SCHEMA), "days", {"day": "VARCHAR(40)"}
        )
        assert row_multiset(
            database.read("days").filter(days.after(col("day"), "20241117"))
        ) == row_multiset(rows[:2])
        assert row_multiset(
            database.read("days").filter(days.before(col("day"), "20241117"))
        ) == row_multiset(rows[2:])


@pytest.mark.parametrize("watermark", ["20241117", "20241117 ", "020241117", "0"])
def test_numeric_rule_pushes_down_watermark_filter(
    spark, database, new_table, watermark
):
    df = create_df(spark, enumerate([*SOURCE_DAYS, " 20241119", "020241119"]), SCHEMA)
    rule = NumberAbove(["day"])
    database.overwrite(
        df.union(create_df(spark, [(0, watermark.strip("0 ") or "0")] * 500, SCHEMA)),
        "days",
        DAY_TYPE,
    )
    new_df = Feed.of(
        DatabaseTable(database, "days", "id"), new_table(), ["day"]
    ).new_rows(rule, watermark)
    assert scan_metric(new_df, "numOutputRows") < df.count()
    assert row_multiset(new_df) == row_multiset(df.filter(rule.is_new(watermark)))
    assert "NOT LIKE" in physical_plan(new_df)


@pytest.mark.parametrize("slices", [1, 2, 5])
def test_partitioned_read_returns_each_row_exactly_once(
    spark, database, folder, slices
):
    rows = [
        (id_, "x") for id_ in [None, -(2**63), -1, 0, 7, 7, 7, 7, 2**53 + 1, 2**63 - 1]
    ]
    database.overwrite(create_df(spark, rows, SCHEMA), "odd_ids")
    assert row_multiset(database.read("odd_ids", split_by="id")) == row_multiset(rows)
    assert row_multiset(
        database.extract("odd_ids", folder / "copy", "id", slices)
    ) == row_multiset(rows)
    with pytest.raises(FileExistsError):
        database.extract("odd_ids", folder / "copy", "id", slices)


def test_partitions_are_balanced_with_skewed_and_strided_ids(spark, database):
    database.overwrite(
        create_df(spark, [(id_ * 1024, "x") for id_ in [*range(3999), 2**50]], SCHEMA),
        "jumpy",
    )
    for df in (
        database.read_in_ranges("jumpy", "id", 4),
        database.read("jumpy", split_by="id"),
    ):
        assert partition_sizes(df) == pytest.approx([1000] * 4, rel=0.05)


def test_append_allows_duplicate_keys_and_overwrite_replaces_rows(spark, database):
    df = create_df(spark, [(1, None), (1, "")], SCHEMA)
    for _ in range(2):
        database.append(df, "target")
    assert database.read("target").count() == 4
    database.overwrite(df, "target")
    assert row_multiset(database.read("target")) == row_multiset(df)


def test_failed_overwrite_preserves_rows_and_drops_staging_table(spark, database):
    database.overwrite(create_df(spark, [(1, "old")], SCHEMA), "target")
    with pytest.raises(Py4JJavaError):
        database.overwrite(
            create_df(spark, [(2, "new")], "id bigint, other string"), "target"
        )
    assert row_multiset(database.read("target")) == row_multiset([(1, "old")])
    assert row_multiset(
        database.read("sys.systables").filter("tabletype = 'T'").select("tablename")
    ) == row_multiset([("TARGET",)])


def test_task_retry_does_not_duplicate_target_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    write_counts = [2]

    def write_first_batch_twice(writer, url, table, mode, options):
        for _ in range(write_counts.pop() if mode == "append" and write_counts else 1):
            original_jdbc(writer, url, table, mode, options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_first_batch_twice)
    database.append(create_df(spark, [(1, "a"), (1, "a")], SCHEMA), "target")
    assert not write_counts
    assert database.read("target").count() == 2


def test_repr_does_not_expose_credentials(spark):
    # Dummy password for testing only.
    assert "made-up" not in repr(
        Database(spark, "jdbc:example://host?password=made-up", {"password": "made-up"})
    )
