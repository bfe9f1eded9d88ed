"""Incrementally maintain a summary table from a stream, accepting arbitrarily late events.

Without a watermark, Spark's streaming aggregations keep every window in the state store indefinitely.
Here the table itself is the state: each micro-batch is aggregated independently and upserted into the
affected partitions, so partitions that receive no new events add no overhead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidehouse.functions.times import time_literal
from tidehouse.operators.summaries import PERIOD, Summary
from tidehouse.session import Materializer
from tidehouse.streaming.runs import Run, batch_label
from tidehouse.warehouse.folders import VersionedStore
from tidehouse.warehouse.table import PartitionValues, Table, Version


@dataclass(frozen=True)
class SummaryTable:
    """A table of a summary's final results, partitioned by period. It is created by the first batch.

    A summary that needs a finalization step stores its partial aggregates in ``<table>_partials``.
    The latest ``versions_kept`` versions of each partition are retained on disk for in-flight queries.
    """

    summary: Summary
    table: Table
    versions_kept: int = 10

    def consume(self, stream: DataFrame, run: Run) -> None:
        """Upsert the stream into the table.

        Each batch is staged under its ID before any partition is switched to it. A batch replayed
        after a restart only completes the switch, so no event is counted twice.
        """
        partition_versions = defaultdict(lambda: VersionedStore(self.versions_kept))
        state_table = (
            Table(self.table.spark, f"{self.table.name}_partials")
            if self.summary.needs_finishing
            else self.table
        )

        def replace_partitions(
            table: Table,
            df: DataFrame,
            periods: Collection[PartitionValues],
            label: str,
        ) -> Version:
            version = Version(table.create(df.schema, [PERIOD]), label)
            written_partitions = {}
            if not version.is_staged():
                written_partitions = table.stage_clustered(df, label).partitions()
            table.switch(version, replacing=periods)
            for period, folder in written_partitions.items():
                partition_versions[table, period].add(folder)
            return version

        def process_batch(batch: DataFrame, batch_id: int, cache: Materializer) -> None:
            partials = self.summary.summarize(batch)
            label = batch_label(batch, batch_id)
            periods = set()
            if state_table.exists():
                periods = self._touched_periods(state_table, cache(partials))
                partials = self.summary.merge(
                    partials.unionByName(state_table.read_partitions(periods))
                )
            version = replace_partitions(state_table, partials, periods, label)
            if self.summary.needs_finishing:
                replace_partitions(
                    self.table, self.summary.finish(version.read()), periods, label
                )

        run.for_each_batch(stream, process_batch)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the current results, optionally only those starting in ``[since, until)``, with partition pruning."""
        df = self.table.read()
        start = col(self.summary.start)
        period_of = self.summary.period_of
        if since:
            df = df.filter(
                (start >= time_literal(since))
                & (col(PERIOD) >= period_of(time_literal(since)))
            )
        if until:
            df = df.filter(
                (start < time_literal(until))
                & (col(PERIOD) <= period_of(time_literal(until)))
            )
        return df.drop(PERIOD)

    def _touched_periods(
        self, table: Table, updates: DataFrame
    ) -> set[PartitionValues]:
        is_affected = self.summary.reaches(updates)
        affected_rows = (
            updates
            if is_affected is None
            else updates.unionByName(table.read().filter(is_affected))
        )
        return set(table.partitions_named_by(affected_rows))
