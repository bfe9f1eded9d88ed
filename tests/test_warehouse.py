"""Tests for warehouse tables, partitions, folders and the catalog."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from tests.helpers import row_multiset, create_df, count_rows_on_disk
from tidehouse.session import temporary_view
from tidehouse.sources.text_files import load_delimited
from tidehouse.warehouse import upkeep
from tidehouse.warehouse.catalog import (
    build_column_report,
    current_database,
    build_partition_report,
)
from tidehouse.warehouse.folders import create_scratch_folder
from tidehouse.warehouse.table import SchemaMismatch

PARTITIONED_SCHEMA = "id bigint, day string"


@pytest.mark.parametrize("day", ["01", "a/b=c", "it's 100%", "a+b\\"])
def test_partition_values_round_trip(spark, new_table, day):
    table = new_table().create(StructType.fromDDL(PARTITIONED_SCHEMA), ["day"])
    table.append_partition(spark.range(1), {"day": day})
    assert row_multiset(
        table.append_partition(spark.range(1, 2), {"day": day})
    ) == row_multiset([(1, day)])
    assert row_multiset(table.read()) == row_multiset([(0, day), (1, day)])
    assert row_multiset(
        build_partition_report(table).drop("partition_name")
    ) == row_multiset([(day, 2)])
    assert upkeep.unused_folders(table) == []
    table.overwrite_partition(spark.range(1), {"day": day})
    assert len(upkeep.unused_folders(table)) == 1


def test_append_preserves_existing_files_without_duplicating_data(spark, new_table):
    table = new_table().fill(
        create_df(spark, [(n, "a") for n in range(100)], PARTITIONED_SCHEMA), ["day"]
    )
    for i in range(3):
        existing_files = set(table.read().inputFiles())
        table.append_partition(spark.range(1), {"day": "a"})
        assert (
            existing_files < set(table.read().inputFiles())
            and count_rows_on_disk(table) == 101 + i
        )


def test_partition_can_be_overwritten_from_same_table(spark, new_table):
    table = new_table().fill(
        create_df(spark, [(1, "a"), (2, "b"), (3, "c")], PARTITIONED_SCHEMA), ["day"]
    )
    unaffected_files = {file for file in table.read().inputFiles() if "day=a" in file}
    table.overwrite_partition(table.read().drop("day"), {"day": "b"})
    table.overwrite_partition(
        table.read_partition({"day": "none"}).drop("day"), {"day": "c"}
    )
    assert row_multiset(table.read()) == row_multiset(
        [(1, "a"), (1, "b"), (2, "b"), (3, "b")]
    )
    assert unaffected_files < set(table.read().inputFiles())


def test_labelled_append_is_idempotent(spark, new_table):
    table = new_table().create(StructType.fromDDL(PARTITIONED_SCHEMA), ["day"])
    for label in ("first", "second", "first"):
        table.append_partition(spark.range(1), {"day": "a"}, label)
    assert table.read().count() == 2


def test_append_rejects_mismatched_partition_spec_or_schema(spark, new_table):
    table = new_table().create(StructType.fromDDL(PARTITIONED_SCHEMA), ["day"])
    with pytest.raises(SchemaMismatch):
        table.append_partition(spark.range(1), {"hour": "01"})
    with pytest.raises(SchemaMismatch):
        table.append_partition(table.read(), {"day": "a"})


def test_insert_values_appends_rows_and_preserves_existing_files(spark, new_table):
    table = new_table().fill(create_df(spark, [(1, "a")], PARTITIONED_SCHEMA))
    existing_files = set(table.read().inputFiles())
    table.insert_values([(1, "a"), (2**40, "'); --"), (None, None)])
    assert row_multiset(table.read()) == row_multiset(
        [(1, "a"), (1, "a"), (2**40, "'); --"), (None, None)]
    )
    assert existing_files < set(table.read().inputFiles())
    with pytest.raises(SchemaMismatch):
        table.insert_values([(1,), (2, 3, 4)])


def test_load_delimited_appends_to_partition_and_keeps_source_file(new_table, tmp_path):
    file = tmp_path / "prices.txt"
    file.write_bytes(b"1|2.5|a\r\n\n3000000000|cheap|\\N|extra")
    table = new_table().create(
        StructType.fromDDL("id int, price double, note string, day string"), ["day"]
    )
    for _ in range(2):
        load_delimited(table, str(file), {"day": "01"}, separator="|")
    assert row_multiset(table.read()) == {
        (1, 2.5, "a", "01"): 2,
        (None, None, None, "01"): 4,
    }


def test_compaction_merges_small_files_and_skips_compact_partitions(
    spark, new_table, monkeypatch
):
    table = new_table()
    for rows in ([(1, "a"), (1, "b")], [(1, "b")], [(2, "b")]):
        table.fill(create_df(spark, rows, PARTITIONED_SCHEMA), ["day"])
    rows = row_multiset(table.read())
    assert upkeep.compact(table) == [("b",)]
    with monkeypatch.context() as patch:
        patch.delattr(type(table), "read")
        assert upkeep.compact(table) == []
    assert (row_multiset(table.read()), len(table.read().inputFiles())) == (rows, 2)


def test_superseded_folders_are_listed_as_unused(spark, new_table):
    table = new_table().create(StructType.fromDDL(PARTITIONED_SCHEMA), ["day"])
    for label, day in [("one", "a"), ("two", "b"), ("three", "b")]:
        table.switch(
            table.stage(create_df(spark, [(0, day)], PARTITIONED_SCHEMA), label)
        )
    unused_paths = upkeep.unused_folders(table)
    assert [path.partition("_versions/")[2] for path in unused_paths] == ["two/day=b"]


def test_column_report_excludes_views_and_other_databases(spark, new_table):
    database, _, table_name = (
        new_table()
        .fill(create_df(spark, [(1, "a")] * 2, PARTITIONED_SCHEMA), ["day"])
        .name.partition(".")
    )
    with current_database(spark, database), temporary_view(spark.range(1)):
        assert sorted(
            build_column_report(spark, spark.catalog.currentDatabase()).collect()
        ) == [
            (table_name, "day", 2, "string", True, 2),
            (table_name, "id", 1, "bigint", False, 2),
        ]
    assert build_column_report(spark, spark.catalog.currentDatabase()).isEmpty()


def test_folder_is_published_atomically_and_only_once(spark, folder):
    output = folder / "out"
    with pytest.raises(SparkRuntimeException):
        output.publish(spark.range(8).filter(assert_true(col("id") < 7).isNull()))
    assert not output.exists()
    assert output.publish(spark.range(2))
    assert not output.publish(spark.range(5))
    with pytest.raises(FileExistsError):
        output.create(spark.range(5))
    assert output.read().count() == 2


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert create_scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    ).path.startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_cluster_session({}))


def test_folder_listing_returns_all_names_verbatim(folder, tmp_path):
    names = [
        "a b",
        "comma, space",
        "day=a%2Fb",
        "line\nbreak",
        "back\\slash",
        "订单",
        "_hidden",
    ]
    (tmp_path / "empty").mkdir()
    for name in names:
        (tmp_path / "full" / name).mkdir(parents=True)
    assert (folder / "full").children() == sorted(names)
    assert (folder / "empty").children() == (folder / "missing").children() == []


def test_stage_clustered_writes_one_file_per_small_partition_in_parallel(
    spark, new_table
):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS id", "string(id % 40) AS day"
    )
    version = new_table().create(df.schema, ["day"]).stage_clustered(df)
    files = [
        name for folder in version.partitions().values() for name in folder.data_files()
    ]
    task_ids = {name.split("-")[1] for name in files}
    assert len(files) == 40 and len(task_ids) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert version.read().count() == 20_000
