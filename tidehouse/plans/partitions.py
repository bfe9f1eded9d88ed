"""Plans that create, load, overwrite and list catalog tables and their partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidehouse.functions.days import day_of, hour_of
from tidehouse.functions.text import (
    BYTE_ORDER_MARK,
    parse_delimited_fields,
    remove_line_breaks,
)
from tidehouse.loads.incremental import ETL_DATE
from tidehouse.loads.replay import reload_days
from tidehouse.operators.skew import cluster_for_write
from tidehouse.plans.workspace import Workspace
from tidehouse.session import parallel_map, union_all
from tidehouse.sources.text_files import load_delimited, load_new_files
from tidehouse.warehouse.catalog import (
    build_column_report,
    current_database,
    build_partition_report,
)
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.storage import DelimitedText
from tidehouse.warehouse.table import Table

LOCATION = "id bigint, name string, location string"
# Maps each load's target partition to the exclusive cutoff day for file arrival.
DROP_FOLDER_LOADS = {
    "20241106": "20241107",
    "20241108": "20241109",
    "20241110": "99999999",
    "20241111": "99999999",
}


def text_partition_load(
    spark: SparkSession, data_dir: str, day: str = "20241106"
) -> DataFrame:
    """Create a day-partitioned table and load all tab-separated files into one partition."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("locations").create(
        StructType.fromDDL(f"{LOCATION}, day string"), ["day"]
    )
    load_delimited(table, _restore_files(workspace), {"day": day})
    return table.read()


def drop_folder_load(
    spark: SparkSession, data_dir: str, loads: Mapping[str, str] = DROP_FOLDER_LOADS
) -> DataFrame:
    """Run incremental loads from a drop folder, each ingesting only the files added since the previous load."""
    workspace = Workspace(spark, data_dir)
    previous_cutoff = ""
    table = workspace.table("locations").create(
        StructType.fromDDL(f"{LOCATION}, day string"), ["day"]
    )
    drop_folder = workspace.folder / "drop"
    arrival_day = day_of(col("dropped_at"))
    for day, cutoff in loads.items():
        _write_files(
            _lines(workspace).filter(
                (arrival_day >= previous_cutoff) & (arrival_day < cutoff)
            ),
            drop_folder / day,
        )
        load_new_files(table, drop_folder.path, {"day": day})
        previous_cutoff = cutoff
    return table.read()


def delimited_table_storage(
    spark: SparkSession, data_dir: str, separator: str = "\t"
) -> DataFrame:
    """Store the warehouse order table as delimited text and return the raw lines of its data files.

    Rows that the format cannot represent are written to a quarantine table instead.
    """
    workspace = Workspace(spark, data_dir)
    orders_df = workspace.export("ods_order")
    table = workspace.table("order_text").create(
        orders_df.schema, [ETL_DATE], DelimitedText(separator)
    )
    table.append_fitting(orders_df, quarantine=workspace.table("order_text_quarantine"))
    partition_dfs = (
        spark.read.text(table.partition_folder(values).path)
        .select(lit(*values), "value")
        .toDF(ETL_DATE, "line")
        for values in table.partitions()
    )
    return union_all(
        [orders_df.select(ETL_DATE, lit("").alias("line")).limit(0), *partition_dfs]
    )


def day_partition_copy(
    spark: SparkSession,
    data_dir: str,
    from_day: str = "20241106",
    to_day: str = "20241107",
) -> DataFrame:
    """Overwrite the location table's ``to_day`` partition with the rows of its ``from_day`` partition."""
    table = _create_locations_by_day(Workspace(spark, data_dir))
    table.overwrite_partition(
        table.read_partition({"day": from_day}).drop("day"), {"day": to_day}
    )
    return table.read()


def two_level_partition_load(
    spark: SparkSession, data_dir: str, day: str = "20241106"
) -> DataFrame:
    """Create a table partitioned by day and hour, overwrite hour 01 from a query and load hour 02 from files."""
    workspace = Workspace(spark, data_dir)
    schema = StructType.fromDDL(f"{LOCATION}, day string, hour string")
    table = workspace.table("locations_by_hour").create(schema, ["day", "hour"])
    day_df = (
        _create_locations_by_day(workspace).read_partition({"day": day}).drop("day")
    )
    table.overwrite_partition(day_df, {"day": day, "hour": "01"})
    load_delimited(table, _restore_files(workspace), {"day": day, "hour": "02"})
    return table.read()


def dynamic_partition_overwrite(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20241113",
    last_day: str = "20241118",
) -> DataFrame:
    """Reload a date range of orders using dynamic partition overwrite, partitioning each row by its modified day."""
    feed = Workspace(spark, data_dir).feed("order_table")
    reload_days(feed, first_day, last_day)
    return feed.target.read()


def partition_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw lines into a table partitioned by day and hour, then list its partitions from the catalog."""
    workspace = Workspace(spark, data_dir)
    partition_by = ["day", "hour"]
    dropped_at = col("dropped_at")
    lines = workspace.export("location_lines").withColumns(
        {"day": day_of(dropped_at), "hour": hour_of(dropped_at)}
    )
    return build_partition_report(
        workspace.table("raw_lines").fill(
            cluster_for_write(lines, partition_by), partition_by
        )
    )


def partition_read(
    spark: SparkSession, data_dir: str, etl_date: str = "20241106"
) -> DataFrame:
    """Read one partition of the warehouse order table with a SQL query that uses partition pruning."""
    table = Workspace(spark, data_dir).feed("order_table").target
    query = "SELECT id, name, modified_time, etl_date FROM IDENTIFIER(:name) WHERE etl_date = :day"
    return spark.sql(query, {"name": table.name, "day": etl_date})


def catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create two partitioned tables and an unpartitioned one in a new database and return their catalog metadata."""
    workspace = Workspace(spark, data_dir)
    partition_by = {
        "ods_order": [ETL_DATE],
        "ods_coupon_use": [ETL_DATE],
        "order1_table": [],
    }
    with current_database(spark, workspace.database):
        parallel_map(
            lambda name: Table(spark, name).recreate(
                workspace.export(name), partition_by[name]
            ),
            partition_by,
        )
        return build_column_report(spark, spark.catalog.currentDatabase())


def table_row_insert(
    spark: SparkSession, data_dir: str, rows: Sequence[tuple[int, str]] = ((1, "zs"),)
) -> DataFrame:
    """Populate an unpartitioned table of ids and names, then append literal rows to it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("names").fill(
        workspace.export("order1_table").select("id", "name")
    )
    table.insert_values(rows)
    return table.read()


def _lines(workspace: Workspace) -> DataFrame:
    return workspace.export("location_lines").filter(col("line").isNotNull())


def _restore_files(workspace: Workspace) -> str:
    """Write the exported lines back to text, one file per task, and return the folder path."""
    folder = workspace.folder / "dropped_files"
    is_first = monotonically_increasing_id() % 2**33 == 0
    folder.create(
        _lines(workspace)
        .withColumn("is_first", is_first)
        .select(_format_output_line()),
        file_format="text",
    )
    return folder.path


def _write_files(lines: DataFrame, folder: Folder) -> None:
    """Write exported lines back to text, one output file per source file."""
    keyed_df = lines.withColumn("file", xxhash64("file_name", "dropped_at"))
    flagged_df = keyed_df.withColumn(
        "is_first",
        row_number().over(Window.partitionBy("file").orderBy("line_id")) == 1,
    )
    folder.create(flagged_df.select(_format_output_line(), "file"), ["file"], "text")


def _format_output_line() -> Column:
    """Remove line breaks and double a leading byte order mark on a file's first line, since readers strip one."""
    line = remove_line_breaks(col("line"))
    needs_extra_bom = col("is_first") & line.startswith(BYTE_ORDER_MARK)
    return (
        when(needs_extra_bom, concat(lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )


def _create_locations_by_day(workspace: Workspace) -> Table:
    fields = parse_delimited_fields(col("line"), StructType.fromDDL(LOCATION))
    locations_df = _lines(workspace).select(
        *fields, day_of(col("dropped_at")).alias("day")
    )
    return workspace.table("locations_by_day").fill(locations_df, ["day"])
