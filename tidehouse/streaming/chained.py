"""Chained streaming aggregation over the micro-batch output of another aggregation.

Spark cannot chain two aggregations in update mode. The second therefore runs as a separate streaming query, which
reads a folder that each micro-batch of the first writes to. Its groups are kept in the state store, so the cost of
a batch scales with the number of groups it updates rather than the total number of groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tidehouse.session import Materializer
from tidehouse.sources.streams import read_parquet_stream
from tidehouse.streaming.runs import Run
from tidehouse.warehouse.folders import Folder, VersionedStore


class IncrementalAggregate:
    """Maintains ``aggregate`` over all input rows so far. ``home`` should be inside the job's checkpoint folder."""

    def __init__(
        self, aggregate: Callable[[DataFrame], DataFrame], home: Folder
    ) -> None:
        self._aggregate = aggregate
        self._home = home
        # Retain two input versions, because a restarting query accesses the files of its last batch again.
        self._inputs = VersionedStore(kept=2)
        self._results = VersionedStore(kept=1)

    def start_from(self, df: DataFrame) -> None:
        """Stage initial rows for the next ``update``. Only the first call for a given ``home`` reads them."""
        (self._home / "rows-start").publish(df)

    def update(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to the aggregate and return the updated groups. Idempotent for a given ``batch_id``."""
        input_folder = self._home / f"rows-{batch_id}"
        output_folder = self._home / f"changed-{batch_id}"
        if input_folder.publish(df):
            self._inputs.add(input_folder)

        def publish_updates(
            updates_df: DataFrame, inner_batch_id: int, cache: Materializer
        ) -> None:
            if output_folder.publish(updates_df.select("group.*")):
                self._results.add(output_folder)

        agg_df = self._aggregate(
            read_parquet_stream(
                self._home.spark, f"{self._home.path}/rows-*", df.schema
            )
        )
        # Spark 4.1 cannot cache a micro-batch sorted by a source column. Wrapping it in a struct hides the ordering.
        Run(self._home / "checkpoint").for_each_update(
            agg_df.select(struct("*").alias("group")), publish_updates
        )
        return output_folder.read(agg_df.schema)
