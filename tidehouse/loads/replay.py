"""Loads over a date range: backfills, catch-ups and reloads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tidehouse.functions import days
from tidehouse.loads.incremental import ETL_DATE, Feed
from tidehouse.loads.rules import AllDaysBetween, LatestDayAbove
from tidehouse.session import caching, union_all
from tidehouse.warehouse.table import Version

log = logging.getLogger(__name__)


def backfill(
    feed: Feed, first_day: str, last_day: str, days_per_batch: int = 31
) -> None:
    """Backfill the target as if the daily load had run every day from ``first_day`` to ``last_day``.

    Each row is assigned to the first ETL date on or after its change day. This does not depend on
    earlier runs, so one source scan covers ``days_per_batch`` days. A restart keeps the completed
    days and resumes from their watermark.
    """
    feed.prepare()
    etl_dates = days.day_range(first_day, last_day)
    for start in range(0, len(etl_dates), days_per_batch):
        batch_dates = etl_dates[start : start + days_per_batch]
        rule = LatestDayAbove(feed.day_columns, until=batch_dates[-1])
        new_df = feed.source.filter(rule.is_new(feed.watermark(rule)))
        dated_df = new_df.withColumn(
            ETL_DATE, _first_etl_date_on_or_after(rule.change_day(), batch_dates)
        )
        feed.target.append(dated_df)


def catch_up(feed: Feed, first_day: str, last_day: str) -> DataFrame:
    """Run the ``AllDaysBetween`` load for each missed day in order and return the appended rows.

    Each run advances the watermark for the next. Candidate rows for all runs are read from the
    source once. Repeating a run under this rule would load duplicates, so each run is labelled
    with its ETL date and applied only once.
    """
    feed.prepare()
    full_range_rule = AllDaysBetween(feed.day_columns, until=last_day)
    watermark = feed.watermark(full_range_rule)
    appended_dfs = []
    with caching() as cache:
        candidates_df = cache(feed.source.filter(full_range_rule.is_new(watermark)))
        for etl_date in days.day_range(first_day, last_day):
            rule = AllDaysBetween(feed.day_columns, until=etl_date)
            new_df = candidates_df.filter(rule.is_new(watermark))
            label = feed.target.run_label(f"catch-up-{etl_date}")
            if Version(feed.target, label).is_switched():
                log.warning(
                    "%s: skipped %s, which has been caught up on before",
                    feed.target.name,
                    etl_date,
                )
            appended_dfs.append(
                feed.target.append_partition(new_df, {ETL_DATE: etl_date}, label)
            )
            watermark = rule.watermark(appended_dfs[-1], at_least=watermark)
    return union_all(appended_dfs)


def reload_days(feed: Feed, first_day: str, last_day: str) -> None:
    """Overwrite the partition of each valid source day in the range, leaving other partitions unchanged."""
    day = col(feed.day_column)
    reload_filter = (
        days.since(day, first_day) & days.until(day, last_day) & days.is_valid_day(day)
    )
    feed.prepare()
    feed.target.overwrite_named_partitions(
        feed.source.filter(reload_filter).withColumn(ETL_DATE, day)
    )


def _first_etl_date_on_or_after(day: Column, etl_dates: Sequence[str]) -> Column:
    return coalesce(*(when(day <= etl_date, etl_date) for etl_date in etl_dates))
