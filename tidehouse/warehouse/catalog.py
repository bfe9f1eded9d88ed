"""Database helpers and catalog metadata reports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    lit,
    replace,
    str_to_map,
    struct,
    url_decode,
)

from tidehouse.session import union_all
from tidehouse.warehouse.table import Table

_COLUMN_REPORT_SCHEMA = (
    "table_name string, column_name string, column_no int, data_type string, "
    "is_partition boolean, table_rows bigint"
)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, and verify that it is registered in the catalog."""
    location_clause = "LOCATION :location" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) {location_clause}",
        {"name": name, "location": location},
    )
    if not spark.catalog.databaseExists(name):
        raise RuntimeError(f"the catalog does not list the database {name}")


@contextmanager
def current_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the session's current database, restoring the previous one on exit."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    """Return the names of the tables in a database, excluding temporary views."""
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})
    return [row.tableName for row in tables.collect() if not row.isTemporary]


def build_column_report(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per column of each table in a database, with the table's row count."""
    reports = [
        _describe_columns(Table(spark, f"{database}.{name}"))
        for name in list_table_names(spark, database)
    ]
    return union_all(reports or [spark.createDataFrame([], _COLUMN_REPORT_SCHEMA)])


def build_partition_report(table: Table) -> DataFrame:
    """Return the name, values and row count of each partition registered in the catalog."""
    columns = table.partition_columns
    # Partition names percent-encode special characters but not "+", which url_decode would turn into a space.
    escaped_name = replace("partition_name", lit("+"), lit("%2B"))
    partition_spec = str_to_map(escaped_name, lit("/"), lit("="))
    partitions = table.partition_names().withColumns(
        {name: url_decode(partition_spec[name]) for name in columns}
    )
    counts = table.read().groupBy(*columns).count()
    return partitions.join(counts, columns, "left").select(
        "partition_name", *columns, coalesce("count", lit(0)).alias("row_count")
    )


def _describe_columns(table: Table) -> DataFrame:
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.name in table.partition_columns).alias("is_partition"),
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    table_name = lit(table.name.rpartition(".")[2]).alias("table_name")
    row_count = table.read().agg(count("*").alias("table_rows"))
    return row_count.select(table_name, inline(array(*columns)), "table_rows")
