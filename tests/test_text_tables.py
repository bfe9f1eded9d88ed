"""Tests for delimited text tables and file ingestion from a landing directory."""

import pytest
from pyspark.sql.types import StructType

from tests import odd_tables
from tests.helpers import at, row_multiset, run_and_count_tasks, create_df
from tidehouse.functions.text import BYTE_ORDER_MARK
from tidehouse.plans import partitions
from tidehouse.sources.text_files import load_new_files
from tidehouse.warehouse import upkeep
from tidehouse.warehouse.storage import DelimitedText
from tidehouse.warehouse.table import Table

SCHEMA = "id bigint, name string, day string"


@pytest.mark.parametrize("separator", ["\t", "|"])
def test_text_table_distinguishes_null_from_empty_and_quarantines_invalid_rows(
    spark, new_table, separator
):
    valid_rows = [(1, None, "01"), (2, "", "01"), (None, ' "é\\ ', "01")]
    invalid_rows = [(4, f"a{separator}b", "01"), (5, "\\N", "02"), (None, "a\r", "01")]
    table, quarantine = (
        new_table().create(
            StructType.fromDDL(SCHEMA), ["day"], DelimitedText(separator)
        ),
        new_table(),
    )
    table.append_fitting(
        create_df(spark, valid_rows + invalid_rows, SCHEMA), quarantine
    )
    assert (
        row_multiset(spark.sql(f"SELECT * FROM {table.name}")),
        row_multiset(quarantine.read()),
    ) == (row_multiset(valid_rows), row_multiset(invalid_rows))

    table = Table(spark, table.name)
    table.insert_values([(6, "x", "01")])
    assert upkeep.compact(table) == [("01",)]
    lines = {
        row.value.replace(separator, ";")
        for row in spark.read.text(table.read().inputFiles()).collect()
    }
    assert lines == {"1;\\N", "2;", '\\N; "é\\ ', "6;x"}

    table.recreate(table.read().select("name", "day").filter("id = 2"), ["day"])
    assert (table.storage, row_multiset(table.read())) == (
        DelimitedText(separator),
        row_multiset([("", "01")]),
    )


def test_files_are_loaded_exactly_once_despite_interruptions(
    spark, new_table, tmp_path, stops
):
    table = new_table().create(StructType.fromDDL(SCHEMA), ["day"])
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    assert load_new_files(table, str(landing_dir), {"day": "00"}) == 0
    for name in ("a [1] 100%.tsv", "b.tsv"):
        (landing_dir / name).write_text("1\tsame\n")
    assert load_new_files(table, str(landing_dir), {"day": "01"}) == 2

    for steps in range(1, 6):
        (landing_dir / f"{steps}.tsv").write_text(f"{steps}\tlater\n")
        assert stops.after(
            steps, lambda: load_new_files(table, str(landing_dir), {"day": "01"})
        )
        load_new_files(
            Table(spark.newSession(), table.name), str(landing_dir), {"day": "02"}
        )
    assert load_new_files(table, str(landing_dir), {"day": "03"}) == 0
    table.refresh()
    assert row_multiset(table.read()) == row_multiset(
        [(1, "same", "01")] * 2 + [(steps, "later", "01") for steps in range(1, 6)]
    )


@pytest.mark.parametrize("layout", ["{}.tsv", "{}/rows.tsv"])
def test_loading_many_small_files_uses_few_tasks(spark, new_table, tmp_path, layout):
    table = new_table().create(StructType.fromDDL(SCHEMA), ["day"])
    landing_dir = tmp_path / "drop"
    file_count = 60 * spark.sparkContext.defaultParallelism
    for i in range(file_count):
        file = landing_dir / layout.format(i)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"{i}\tsmall\n")

    for day, expected_count in (("01", file_count), ("02", 0)):
        loaded_count, task_count = run_and_count_tasks(
            spark, lambda: load_new_files(table, str(landing_dir), {"day": day})
        )
        assert loaded_count == expected_count
        assert 0 < task_count < file_count / 3
    assert row_multiset(table.read()) == row_multiset(
        [(i, "small", "01") for i in range(file_count)]
    )


@pytest.mark.parametrize(
    "plan", [partitions.text_partition_load, partitions.drop_folder_load]
)
def test_byte_order_mark_in_line_survives_file_round_trip(spark, tmp_path, plan):
    lines = [(i, "a.tsv", at(0), f"{BYTE_ORDER_MARK}7\tAnn") for i in range(3)]
    loaded_df = plan(spark, odd_tables.write(tmp_path, {"location_lines": lines}))
    assert row_multiset(loaded_df.select("id", "name")) == {(None, "Ann"): 3}
