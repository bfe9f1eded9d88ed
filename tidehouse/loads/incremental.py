"""Initial and daily incremental loads into tables partitioned by load date (``etl_date``)."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from tidehouse.functions import days
from tidehouse.functions.logic import all_of
from tidehouse.loads.rules import (
    LatestDayAbove,
    NumberAbove,
    ValidDayAbove,
    WatermarkRule,
)
from tidehouse.operators.changes import missing_rows
from tidehouse.session import caching, parallel_map
from tidehouse.sources.jdbc import DatabaseTable
from tidehouse.warehouse.storage import PARQUET, Storage
from tidehouse.warehouse.table import Table, Version, generate_version_label

log = logging.getLogger(__name__)

ETL_DATE = "etl_date"


@dataclass(frozen=True)
class Feed:
    """A source, its target warehouse table, and the date columns used for change tracking.

    Setting ``origin`` to the source's underlying database table allows more work to be pushed down.
    If the target does not exist, it is created in the ``storage`` format.
    """

    name: str
    source: DataFrame
    target: Table
    day_columns: Sequence[str] = ("modified_time",)
    origin: DatabaseTable | None = None
    storage: Storage = PARQUET

    @classmethod
    def of(
        cls,
        source_table: DatabaseTable,
        target: Table,
        day_columns: Sequence[str] = ("modified_time",),
    ) -> Feed:
        """Create a feed from a database table."""
        return cls(
            source_table.name, source_table.read(), target, day_columns, source_table
        )

    def prepare(self) -> None:
        """Create the target if it does not exist and validate that the source schema matches it.

        Also complete any interrupted append, since its first files may already have advanced the watermark.
        """
        schema = StructType([*self.source.schema, StructField(ETL_DATE, StringType())])
        self.target.create(schema, [ETL_DATE], self.storage).require_schema(schema)
        self.target.finish_appends()

    def new_rows(self, rule: WatermarkRule, watermark: str | None) -> DataFrame:
        """Return the source rows that are new according to ``rule`` and ``watermark``."""
        predicate = self.origin and rule.database_condition(
            watermark, self.origin.database.quoted
        )
        return (self.origin.read(predicate) if predicate else self.source).filter(
            rule.is_new(watermark)
        )

    def watermark(self, rule: WatermarkRule) -> str | None:
        """Compute the target's watermark across all partitions.

        The latest partition is read first to get a lower bound. The search for a later date can then
        skip nearly all files using their statistics, which avoids decoding the table's full history.
        """
        latest_partition = self.target.read_partitions(
            sorted(self.target.partitions())[-1:]
        )
        return rule.watermark(
            self.target.read(), at_least=rule.watermark(latest_partition)
        )

    @property
    def day_column(self) -> str:
        """The date column, for loads that require exactly one."""
        if len(self.day_columns) != 1:
            raise ValueError(
                f"this load needs exactly one day column, not {list(self.day_columns)}"
            )
        return self.day_columns[0]


@dataclass(frozen=True)
class LoadResult:
    """A load's starting watermark and the rows it appended, read back from the target table.

    ``outcome`` is ``resumed`` if the load only completed an interrupted run, or ``skipped`` if the source was not read.
    """

    watermark: str | None
    rows: DataFrame
    outcome: Literal["loaded", "resumed", "skipped"] = "loaded"


def initial_load(feed: Feed, cutoff: str) -> None:
    """Replace the target with a single partition of the rows whose dates are all strictly before ``cutoff``.

    The target keeps its storage format, and existing rows remain until the source has been fully read.
    """
    source_df = feed.origin.read_in_ranges() if feed.origin else feed.source
    is_before_cutoff = all_of(
        days.before(col(name), cutoff) for name in feed.day_columns
    )
    feed.target.recreate(
        source_df.filter(is_before_cutoff).withColumn(ETL_DATE, lit(cutoff)),
        [ETL_DATE],
        feed.storage,
    )
    log.info("%s: replaced with the rows before %s", feed.target.name, cutoff)


def initial_loads(
    feeds: Sequence[Feed], cutoff: str | None = None, run_date: date | None = None
) -> None:
    """Run initial loads for several feeds in parallel. The cutoff defaults to two days before the run date."""
    cutoff = cutoff or days.format_day(run_date or date.today(), -2)
    parallel_map(lambda feed: initial_load(feed, cutoff), feeds)


def incremental_load(
    feed: Feed, rule: WatermarkRule, etl_date: str, once: bool = False
) -> LoadResult:
    """Append the new source rows selected by ``rule`` to the ``etl_date`` partition.

    If the rule can reselect loaded rows and this date's last load was interrupted, only that load is completed.
    With ``once``, an already loaded date is skipped. The result's ``outcome`` reports which case applied.
    """
    target = feed.target
    prefix = f"load-{type(rule).__name__}-{etl_date}"
    pending_labels = []
    if target.exists():
        prefix = target.run_label(prefix)
        pending_labels = target.unfinished_labels(prefix) if rule.retakes_rows else []
    feed.prepare()
    watermark = feed.watermark(rule)
    label = (
        pending_labels[0]
        if pending_labels
        else prefix if once else f"{prefix}-{generate_version_label()}"
    )
    if once and not pending_labels and Version(target, label).is_switched():
        log.warning("%s: skipped, as %s has been loaded before", target.name, etl_date)
        return LoadResult(watermark, target.read().limit(0), "skipped")
    appended_df = target.append_partition(
        feed.new_rows(rule, watermark), {ETL_DATE: etl_date}, label
    )
    outcome = "resumed" if pending_labels else "loaded"
    partitions = ", ".join(day for (day,) in target.partitions())
    log.info(
        "%s: %s from watermark %r; partitions: %s",
        target.name,
        outcome,
        watermark,
        partitions,
    )
    return LoadResult(watermark, appended_df, outcome)


def daily_load(feed: Feed, run_date: date | None = None) -> LoadResult:
    """Append rows strictly above the watermark to the partition for the day before the run date."""
    yesterday = days.format_day(run_date or date.today(), -1)
    return incremental_load(feed, LatestDayAbove(feed.day_columns), yesterday)


def numeric_daily_loads(
    feeds: Sequence[Feed], run_date: date | None = None
) -> list[LoadResult]:
    """Incrementally load several tables into the run date's partition, each using its own numeric watermark.

    Each table is loaded once per run date, so a rerun after a failure skips completed tables and loads the rest.
    """
    today = days.format_day(run_date or date.today())
    for feed in feeds:
        feed.prepare()
    return parallel_map(
        lambda feed: incremental_load(
            feed, NumberAbove(feed.day_columns), today, once=True
        ),
        feeds,
    )


def validated_load(
    feed: Feed, quarantine: Table, run_date: date | None = None
) -> DataFrame:
    """Run a daily load in which only valid dates before the run date are loaded or advance the watermark.

    Rows with a missing, malformed or future date are written to the quarantine table, overwriting those
    from an earlier run on the same date. Returns the loaded and quarantined rows with their ``outcome``.
    """
    run_date = run_date or date.today()
    today = days.format_day(run_date)
    yesterday = days.format_day(run_date, -1)
    rule = ValidDayAbove(feed.day_columns, until=yesterday)
    partition = {ETL_DATE: yesterday}
    outcome = col("outcome")
    feed.prepare()
    is_new = rule.is_new(feed.watermark(rule))
    outcome_expr = coalesce(
        days.invalid_day_reason(col(feed.day_column), today), when(is_new, "loaded")
    )
    with caching() as cache:
        classified_df = cache(
            feed.source.withColumn("outcome", outcome_expr).filter(outcome.isNotNull())
        )
        Feed(feed.name, classified_df, quarantine).prepare()
        quarantine.overwrite_partition(
            classified_df.filter(outcome != "loaded"), partition
        )
        loaded_df = feed.target.append_partition(
            classified_df.filter(outcome == "loaded").drop("outcome"), partition
        )
    return loaded_df.withColumn("outcome", lit("loaded")).unionByName(
        quarantine.read_partition(partition)
    )


def lookback_load(
    feed: Feed, lookback_days: int, run_date: date | None = None
) -> DataFrame:
    """Re-read the lookback window, then append and return the rows missing from the target.

    A strict watermark misses late-arriving rows whose date has already been loaded. Comparing
    full rows detects them and makes the load idempotent.
    """
    run_date = run_date or date.today()
    first_day = days.format_day(run_date, -lookback_days)
    last_day = days.format_day(run_date, -1)
    day = col(feed.day_column)
    in_window = days.since(day, first_day) & days.until(day, last_day)
    feed.prepare()
    missing_df = missing_rows(
        feed.source.filter(in_window), feed.target.read().filter(in_window)
    )
    return feed.target.append_partition(missing_df, {ETL_DATE: last_day})


def preview_load(
    source_df: DataFrame, target_df: DataFrame, rule: WatermarkRule, limit: int = 20
) -> DataFrame:
    """Dry-run a load: return up to ``limit`` new rows, each with the ``watermark`` and total ``new_rows`` count."""
    watermark = rule.watermark(target_df)
    new_df = source_df.filter(rule.is_new(watermark))
    summary_columns = {
        "watermark": lit(watermark).cast("string"),
        "new_rows": new_df.agg(count("*")).scalar(),
    }
    return new_df.limit(limit).withColumns(summary_columns)


def load_status(target_df: DataFrame, day_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a table's load status: ``watermark``, ``last_etl_date`` and ``row_count``."""
    return target_df.agg(
        F.max(LatestDayAbove(day_columns).change_day()).alias("watermark"),
        F.max(ETL_DATE).alias("last_etl_date"),
        count("*").alias("row_count"),
    )
