"""Run streaming queries and write micro-batch output exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidehouse.session import Materializer, caching, default_settings
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.table import Table

BatchHandler = Callable[[DataFrame, int, Materializer], None]

# RocksDB keeps state off-heap, and changelog checkpointing persists only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_JOB_PREFIX = "_job-"


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger of a streaming job.

    With an ``interval`` such as ``"10 seconds"``, the job runs until stopped. Without one, it processes
    all available input and returns; the next run resumes from the checkpoint.
    """

    checkpoint: Folder
    interval: str | None = None

    def job_name(self) -> str:
        """Return the unique job name stored in the checkpoint, generating it on first use."""
        if not _list_job_names(self.checkpoint):
            self.checkpoint.mark(_JOB_PREFIX + uuid.uuid4().hex)
        return _list_job_names(self.checkpoint)[0]

    def claim(self, output: Folder) -> None:
        """Register this job as the folder's writer, raising ``FileExistsError`` if it belongs to another job.

        Batch IDs start at 0 for every job, so this job would mistake the other's batches for its own and skip them.
        """
        if (writers := _list_job_names(output)) != [self.job_name()]:
            has_batches = any(
                name.startswith(("batch=", "_spark_metadata"))
                for name in output.children()
            )
            if writers or (has_batches and not (self.checkpoint / "offsets").exists()):
                raise FileExistsError(
                    f"{output.path} holds the output of a job with another checkpoint"
                )
            output.mark(_JOB_PREFIX + self.job_name())

    def to_folder(self, stream: DataFrame, output: Folder) -> None:
        """Append the stream to a Parquet folder. Each batch becomes visible to Spark readers atomically."""
        self.claim(output)
        _await_and_stop(self._writer(stream).start(output.path, "parquet"))

    def to_table(self, stream: DataFrame, table: Table) -> None:
        """Append the stream to a dedicated Parquet table, creating it if it does not exist."""
        self.claim(table.create(stream.schema).home)
        _await_and_stop(self._writer(stream).toTable(table.name, "parquet"))
        table.refresh()

    def to_console(self, stream: DataFrame, num_rows: int = 20) -> None:
        """Print the first ``num_rows`` rows of each batch, to preview a stream before storing it."""
        _await_and_stop(
            self._writer(stream)
            .options(numRows=num_rows, truncate=False)
            .start(format="console")
        )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Call ``handler`` with each micro-batch, its ID and a function that caches DataFrames during the call.

        The last batch may be replayed after a restart, so ``handler`` must be idempotent.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with caching() as cache:
                handler(batch, batch_id, cache)

        _await_and_stop(
            self._writer(stream).outputMode(mode).foreachBatch(process_batch).start()
        )

    def for_each_update(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Run ``for_each_batch`` on a streaming aggregation in update mode: each batch contains the changed groups."""

        def process_batch(batch: DataFrame, batch_id: int, cache: Materializer) -> None:
            # State is committed only when the whole batch is evaluated, so force that even if its output exists.
            cache(batch).count()
            handler(batch, batch_id, cache)

        with default_settings(stream.sparkSession, STATE_SETTINGS):
            self.for_each_batch(stream, process_batch, "update")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", self.checkpoint.path
        ).trigger(**trigger)


def batch_label(batch: DataFrame, batch_id: int) -> str:
    """Return a label for the current micro-batch that is stable across restarts and unique across jobs."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{query_id}-{batch_id}"


@dataclass(frozen=True)
class BatchOutput:
    """An output folder with one subfolder per micro-batch, each written atomically and exactly once."""

    folder: Folder

    def claim(self, run: Run) -> None:
        """Reserve the folder for one job."""
        run.claim(self.folder)

    def write(self, run: Run, batch_id: int | str, df: DataFrame) -> None:
        """Write a batch, skipping it if it has already been written."""
        self.of_batch(batch_id).publish(df)

    def of_batch(self, batch_id: int | str) -> Folder:
        """Return the subfolder for a batch."""
        return self.folder / f"batch={batch_id}"

    def batch_ids(self) -> list[int]:
        """Return the numeric IDs of the written batches in ascending order."""
        names = (name.removeprefix("batch=") for name in self.folder.children())
        return sorted(int(name) for name in names if name.isdigit())

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self.folder.read().drop("batch")


@dataclass(frozen=True)
class TableOutput:
    """A table sink that appends each micro-batch exactly once, creating the table if it does not exist."""

    table: Table

    def claim(self, run: Run) -> None:
        """Do nothing: the table distinguishes batches from different jobs, so it needs no reservation."""

    def write(self, run: Run, batch_id: int | str, df: DataFrame) -> None:
        """Append a batch, skipping it if it has already been appended."""
        label = f"stream-{run.job_name()}-{batch_id}"
        self.table.add_files(self.table.create(df.schema).stage_clustered(df, label))

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self.table.read()


@dataclass(frozen=True)
class EventFilter:
    """Passes events that satisfy ``usable`` to a job and quarantines the rest for inspection."""

    usable: Column
    set_aside: BatchOutput

    def unusable(self, events: DataFrame) -> DataFrame:
        """Return the events to quarantine: those for which ``usable`` is false or null."""
        return events.filter(~coalesce(self.usable, lit(False)))


def _list_job_names(folder: Folder) -> list[str]:
    return [
        name.removeprefix(_JOB_PREFIX)
        for name in folder.children()
        if name.startswith(_JOB_PREFIX)
    ]


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
