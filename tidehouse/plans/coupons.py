"""Plans for loading the coupon table, which tracks changes in three date columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidehouse.loads import incremental, merges, replay
from tidehouse.loads.incremental import ETL_DATE
from tidehouse.loads.rules import AllDaysBetween, AnyDayAbove
from tidehouse.operators.audits import count_by_day
from tidehouse.operators.changes import get_latest_per_key
from tidehouse.plans.workspace import COUPON_DAYS, Workspace
from tidehouse.warehouse.keyed import KeyedTable


def coupon_initial_load(
    spark: SparkSession, data_dir: str, cutoff: str = "20241110"
) -> DataFrame:
    """Run the initial load of coupons claimed, used and paid before ``cutoff``, and return the target table."""
    feed = Workspace(spark, data_dir).feed("coupon_use")
    incremental.initial_load(feed, cutoff)
    return feed.target.read()


def coupon_incremental_load(
    spark: SparkSession, data_dir: str, until: str = "20241118"
) -> DataFrame:
    """Append coupons whose dates all fall between the watermark and ``until``, and return the target table."""
    feed = Workspace(spark, data_dir).feed("coupon_use")
    incremental.incremental_load(
        feed, AllDaysBetween(COUPON_DAYS, until), etl_date=until
    )
    return feed.target.read()


def coupon_changed_load(
    spark: SparkSession, data_dir: str, until: str = "20241118"
) -> DataFrame:
    """Append and return coupons with at least one date after the watermark and no later than ``until``."""
    feed = Workspace(spark, data_dir).feed("coupon_use")
    return incremental.incremental_load(
        feed, AnyDayAbove(COUPON_DAYS, until), etl_date=until
    ).rows


def coupon_daily_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20241113",
    last_day: str = "20241118",
) -> DataFrame:
    """Backfill missed daily coupon loads over a date range and return the appended rows."""
    return replay.catch_up(
        Workspace(spark, data_dir).feed("coupon_use"), first_day, last_day
    )


def coupon_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source snapshot into the current coupon table and return the inserts, updates and deletes."""
    workspace = Workspace(spark, data_dir)
    order_columns = [ETL_DATE, "pay_time", "used_time", "get_time", "name"]
    latest = get_latest_per_key(
        workspace.export("ods_coupon_use"), ["id"], order_columns
    ).drop(ETL_DATE)
    current_table = workspace.table("coupon_current")
    KeyedTable(current_table, ["id"]).create(latest.schema).write(latest)
    changes = merges.merge_snapshot(
        current_table,
        workspace.export("coupon_use"),
        workspace.table("coupon_changes"),
        ["id"],
    )
    return changes.select("id", "action", "name", *COUPON_DAYS)


def warehouse_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by reruns and inclusive bounds, and return the coupon warehouse table."""
    table = Workspace(spark, data_dir).feed("coupon_use").target
    merges.remove_repeats(table)
    return table.read()


def coupon_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coupons claimed, used, paid and changed on each day."""
    date_columns_by_metric = {
        "got_count": "get_time",
        "used_count": "used_time",
        "paid_count": "pay_time",
    }
    return count_by_day(
        Workspace(spark, data_dir).export("coupon_use"),
        date_columns_by_metric,
        "changed_count",
    )
