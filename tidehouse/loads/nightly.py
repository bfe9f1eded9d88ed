"""Nightly job that loads every source incrementally and writes one audit record per load."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit
from pyspark.sql.types import StructType

from tidehouse.functions.days import format_day
from tidehouse.loads.incremental import ETL_DATE, Feed
from tidehouse.loads.rules import LatestDayAbove
from tidehouse.session import parallel_map
from tidehouse.warehouse.table import Table, Version

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "table_name string, etl_date string, watermark_before string, watermark_after string, "
    "rows_loaded bigint, rows_after bigint"
)
_LABEL_PREFIX = "nightly-"


def run_nightly_load(
    feeds: Sequence[Feed], audit_table: Table, run_date: date | None = None
) -> DataFrame:
    """Load every feed through the day before ``run_date`` and return that day's audit records.

    No table is loaded unless every source is compatible with its target. The run is idempotent:
    repeating it, or restarting it after a failure at any point, yields the same tables and audit records.
    """
    if len({feed.name for feed in feeds}) < len(feeds):
        raise ValueError("every feed needs a name of its own")
    etl_date = format_day(run_date or date.today(), -1)
    audit_schema = StructType.fromDDL(AUDIT_SCHEMA)
    audit_table.create(audit_schema, [ETL_DATE, "table_name"])
    for feed in feeds:
        feed.prepare()
    parallel_map(lambda feed: _load_with_recovery(feed, audit_table, etl_date), feeds)
    return audit_table.read_partition({ETL_DATE: etl_date}).select(*audit_schema.names)


def _load_with_recovery(feed: Feed, audit_table: Table, etl_date: str) -> None:
    """Complete any interrupted runs before loading ``etl_date``, so their staged rows are not loaded twice."""
    prefix = feed.target.run_label(_LABEL_PREFIX)
    interrupted_dates = [
        label.removeprefix(prefix) for label in feed.target.unfinished_labels(prefix)
    ]
    for load_date in dict.fromkeys([*interrupted_dates, etl_date]):
        _load_idempotently(feed, audit_table, load_date)


def _load_idempotently(feed: Feed, audit_table: Table, etl_date: str) -> None:
    """Stage both the data and its audit record before committing either.

    The audit record captures the table's pre-load state, which a retry cannot recover once the
    data is committed. The record is committed last, so an audited load is always complete.
    """
    data_version = Version(feed.target, feed.target.run_label(_LABEL_PREFIX + etl_date))
    audit_version = Version(
        audit_table, f"{data_version.label}-{quote(feed.name, safe='')}"
    )
    if not audit_version.is_staged():
        rule = LatestDayAbove(feed.day_columns, until=etl_date)
        watermark = feed.watermark(rule)
        existing_count = feed.target.read().count()
        new_df = feed.source.filter(rule.is_new(watermark))
        feed.target.stage_append(
            new_df.withColumn(ETL_DATE, lit(etl_date)), data_version.label
        )

        watermark_before = lit(watermark).cast("string")
        audit_df = data_version.read().agg(
            lit(feed.name).alias("table_name"),
            lit(etl_date).alias(ETL_DATE),
            watermark_before.alias("watermark_before"),
            greatest(watermark_before, F.max(rule.change_day())).alias(
                "watermark_after"
            ),
            count("*").alias("rows_loaded"),
            (count("*") + existing_count).alias("rows_after"),
        )
        audit_table.stage(audit_df, audit_version.label)
    feed.target.add_files(data_version)
    audit_table.switch(audit_version)
    log.info("%s: loaded up to %s", feed.target.name, etl_date)
