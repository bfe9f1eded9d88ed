"""Plans that load, reconcile and maintain the warehouse order tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidehouse.loads import incremental, merges, replay
from tidehouse.loads.incremental import ETL_DATE, Feed
from tidehouse.loads.rules import LatestDayAbove
from tidehouse.operators.audits import reconcile
from tidehouse.plans.workspace import (
    EXPORT_DATE,
    NUMBERED_ORDER_TABLES,
    ORDER_DAYS,
    Workspace,
)
from tidehouse.session import union_all


def order_initial_load(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Run the initial load of orders modified more than two days before the run date and return the target table."""
    feed = Workspace(spark, data_dir).feed("order_table")
    incremental.initial_loads([feed], run_date=run_date)
    return feed.target.read()


def order_incremental_load(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Append the orders above the high watermark and return the target table."""
    feed = Workspace(spark, data_dir).feed("order_table")
    incremental.daily_load(feed, run_date)
    return feed.target.read()


def order_tables_initial_load(
    spark: SparkSession, data_dir: str, cutoff: str = "20241110"
) -> DataFrame:
    """Overwrite each of the three numbered order tables with its source rows dated before ``cutoff``."""
    feeds = Workspace(spark, data_dir).feeds(NUMBERED_ORDER_TABLES)
    incremental.initial_loads(feeds, cutoff)
    return _union_targets(feeds)


def order_tables_incremental_load(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Incrementally load each of the three numbered order tables from its own watermark, compared numerically."""
    feeds = Workspace(spark, data_dir).feeds(NUMBERED_ORDER_TABLES)
    incremental.numeric_daily_loads(feeds, run_date)
    return _union_targets(feeds)


def order_validated_load(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Run a validated daily load and return the appended and quarantined rows with their outcomes."""
    workspace = Workspace(spark, data_dir)
    outcomes_df = incremental.validated_load(
        workspace.feed("order_table"), workspace.table("quarantine"), run_date
    )
    return outcomes_df.select("id", "name", "modified_time", ETL_DATE, "outcome")


def order_lookback_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXPORT_DATE,
    lookback_days: int = 7,
) -> DataFrame:
    """Append and return the rows in the lookback window that are missing from the warehouse."""
    return incremental.lookback_load(
        Workspace(spark, data_dir).feed("order_table"), lookback_days, run_date
    )


def order_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20241110",
    last_day: str = "20241118",
) -> DataFrame:
    """Backfill the order table from scratch, as if the daily load had run for each day in the range."""
    workspace = Workspace(spark, data_dir)
    feed = Feed(
        "order_table", workspace.export("order_table"), workspace.table("order_table")
    )
    replay.backfill(feed, first_day, last_day)
    return feed.target.read()


def order_load_preview(
    spark: SparkSession, data_dir: str, shown: int = 20
) -> DataFrame:
    """Dry-run the daily load and return its watermark, row count and sample rows."""
    workspace = Workspace(spark, data_dir)
    rule = LatestDayAbove(ORDER_DAYS)
    return incremental.preview_load(
        workspace.export("order_table"), workspace.export("ods_order"), rule, shown
    )


def order_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse order table against its source, counting missing and surplus rows per day."""
    workspace = Workspace(spark, data_dir)
    return reconcile(
        workspace.export("order_table"), workspace.export("ods_order"), "modified_time"
    )


def order_current_upsert(
    spark: SparkSession, data_dir: str, until: str = "20241118"
) -> DataFrame:
    """Upsert the daily increment and return each order's latest state with its merge action."""
    workspace = Workspace(spark, data_dir)
    existing_df = workspace.export("ods_order").drop(ETL_DATE)
    current_table = workspace.table("order_current")
    recency_columns = ["modified_time", "name"]
    merges.build_current(current_table, existing_df, ["id"], recency_columns)

    rule = LatestDayAbove(ORDER_DAYS, until)
    increment_df = workspace.export("order_table").filter(
        rule.is_new(rule.watermark(existing_df))
    )
    actions_df = merges.upsert_current(
        current_table, increment_df, ["id"], recency_columns
    ).select("id", "action")
    return (
        current_table.read().join(actions_df, "id", "left").fillna({"action": "kept"})
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 order history from the warehouse, then merge in the source rows."""
    workspace = Workspace(spark, data_dir)
    history_table = workspace.table("order_history")
    for df in (
        workspace.export("ods_order").drop(ETL_DATE),
        workspace.export("order_table"),
    ):
        merges.merge_history(history_table, df, ["id"], "modified_time")
    return history_table.read()


def _union_targets(feeds: Sequence[Feed]) -> DataFrame:
    return union_all(
        feed.target.read().select(lit(feed.name).alias("source_table"), "*")
        for feed in feeds
    )
