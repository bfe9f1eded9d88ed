"""Jobs that span all sources: the nightly load, rollback, audit reports and seed data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidehouse.functions.days import format_day
from tidehouse.loads.incremental import ETL_DATE, load_status
from tidehouse.loads.nightly import run_nightly_load
from tidehouse.loads.rollback import roll_back
from tidehouse.operators.audits import find_load_gaps, profile_day_columns
from tidehouse.plans.workspace import (
    DAY_COLUMNS,
    EXPORT_DATE,
    NUMBERED_ORDER_TABLES,
    Workspace,
)
from tidehouse.session import parallel_map, union_all
from tidehouse.sources.seed import generate_seed_rows


def nightly_load_run(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Run the nightly load for all five sources and return its audit records."""
    workspace = Workspace(spark, data_dir)
    return run_nightly_load(
        workspace.feeds(DAY_COLUMNS), workspace.table("load_audit"), run_date
    )


def warehouse_rollback(
    spark: SparkSession, data_dir: str, last_good_day: str = "20241110"
) -> DataFrame:
    """Roll back loads after ``last_good_day`` and report the removed data and watermark change per table."""
    feeds = Workspace(spark, data_dir).feeds(DAY_COLUMNS)
    return roll_back([(feed.target, feed.day_columns) for feed in feeds], last_good_day)


def high_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each warehouse table is loaded."""
    workspace = Workspace(spark, data_dir)
    return union_all(
        _prepend_literal_column(
            load_status(workspace.warehouse_rows(source), day_columns),
            "table_name",
            source,
        )
        for source, day_columns in DAY_COLUMNS.items()
    )


def load_gap_report(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Report the ranges of missing daily partitions before the run date for each warehouse table."""
    workspace = Workspace(spark, data_dir)
    yesterday = format_day(run_date, -1)
    return union_all(
        _prepend_literal_column(
            find_load_gaps(workspace.warehouse_rows(source), ETL_DATE, yesterday),
            "table_name",
            source,
        )
        for source in DAY_COLUMNS
    )


def source_day_profile(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Profile each source's day columns to assess whether they are usable as watermark columns."""
    workspace = Workspace(spark, data_dir)
    return union_all(
        _prepend_literal_column(
            profile_day_columns(
                workspace.export(source), day_columns, format_day(run_date)
            ),
            "table_name",
            source,
        )
        for source, day_columns in DAY_COLUMNS.items()
    )


def seed_source_tables(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE, seed: int = 42
) -> DataFrame:
    """Seed the numbered order tables and the coupon table with synthetic data, matching the source row counts."""
    workspace = Workspace(spark, data_dir)
    tables = {
        source: workspace.table(source)
        for source in (*NUMBERED_ORDER_TABLES, "coupon_use")
    }

    def seed_table(source: str) -> DataFrame:
        source_df = workspace.export(source)
        seed_df = generate_seed_rows(
            source_df,
            source_df.count(),
            DAY_COLUMNS[source],
            run_date,
            f"{seed}/{source}",
        )
        return _prepend_literal_column(
            tables[source].recreate(seed_df).read(), "source_table", source
        )

    return union_all(parallel_map(seed_table, tables))


def _prepend_literal_column(rows: DataFrame, column_name: str, name: str) -> DataFrame:
    return rows.select(lit(name).alias(column_name), "*")
