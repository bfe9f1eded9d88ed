"""Access to the exported tables, and scratch storage for plan runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tidehouse.loads.incremental import ETL_DATE, Feed
from tidehouse.operators.ordered import OrderedOperator
from tidehouse.operators.readings import READING_EVENT_SCHEMA
from tidehouse.operators.summaries import Summary
from tidehouse.operators.window_rules import EvaluatedTimeWindows
from tidehouse.session import parallel_map
from tidehouse.sources.streams import (
    TOPIC_RECORD_SCHEMA,
    read_parquet_stream,
    replay_as_stream,
)
from tidehouse.streaming.ordered import OrderedJob
from tidehouse.streaming.runs import BatchOutput, Run, EventFilter, TableOutput
from tidehouse.streaming.summary_tables import SummaryTable
from tidehouse.warehouse.catalog import create_database
from tidehouse.warehouse.folders import Folder, create_scratch_folder
from tidehouse.warehouse.table import Table

# Snapshot date of the exported tables.
EXPORT_DATE = date(2024, 11, 19)

ORDER_DAYS = ("modified_time",)
COUPON_DAYS = ("get_time", "used_time", "pay_time")
NUMBERED_ORDER_TABLES = ("order1_table", "order2_table", "order3_table")
# Change-tracking date columns for each database source.
DAY_COLUMNS = {
    "order_table": ORDER_DAYS,
    **dict.fromkeys(NUMBERED_ORDER_TABLES, ORDER_DAYS),
    "coupon_use": COUPON_DAYS,
}

_ORDER = "id bigint, name string, modified_time string"
_COUPON = "id bigint, name string, get_time string, used_time string, pay_time string"
SCHEMAS = {
    "order_table": _ORDER,
    **dict.fromkeys(NUMBERED_ORDER_TABLES, _ORDER),
    "coupon_use": _COUPON,
    "ods_order": f"{_ORDER}, etl_date string",
    "ods_order123": f"{_ORDER}, etl_date string, source_table string",
    "ods_coupon_use": f"{_COUPON}, etl_date string",
    "location_lines": "line_id bigint, file_name string, dropped_at timestamp_ntz, line string",
    "person_json": "record_id bigint, body string",
    "number_events": READING_EVENT_SCHEMA,
    "mall_log": TOPIC_RECORD_SCHEMA,
}

# Micro-batch size limits per cluster core.
BATCH_BYTES_PER_CORE = 64 * 2**20
BATCH_EVENTS_PER_CORE = 2_000_000
# Minimum micro-batches per replay, so that it also exercises carrying state across batches.
MIN_BATCHES = 2

_rehearsed_databases: ContextVar[list[str]] = ContextVar("rehearsed_databases")


@contextmanager
def rehearsal(spark: SparkSession) -> Iterator[None]:
    """On exit, drop the databases that plans created inside the block. Consume their results before exiting."""
    token = _rehearsed_databases.set([])
    try:
        yield
    finally:
        for name in _rehearsed_databases.get():
            spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": name})
        _rehearsed_databases.reset(token)


class Workspace:
    """Read access to the exports, plus a scratch folder and database scoped to a single plan run."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._exports = Folder(spark, str(data_dir))

    def export(self, name: str) -> DataFrame:
        """Read an exported table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream an exported table in file order, in size-limited micro-batches."""
        max_bytes = (
            None
            if files_per_batch
            else BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return read_parquet_stream(
            self.spark, self._path(name), SCHEMAS[name], files_per_batch, max_bytes
        )

    def stream_in_order(
        self, events: DataFrame, order: Sequence[str], min_batches: int = 1
    ) -> DataFrame:
        """Stream stored events in arrival order, in size-limited micro-batches."""
        num_batches = 1 + events.count() // (
            BATCH_EVENTS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return replay_as_stream(
            events,
            order,
            self.folder / "recording",
            max(num_batches, min_batches, MIN_BATCHES),
        )

    def warehouse_rows(self, source: str) -> DataFrame:
        """Read a source's rows from the export of its target warehouse table."""
        if source in NUMBERED_ORDER_TABLES:
            return (
                self.export("ods_order123")
                .filter(col("source_table") == source)
                .drop("source_table")
            )
        return self.export(
            {"order_table": "ods_order", "coupon_use": "ods_coupon_use"}[source]
        )

    @cached_property
    def folder(self) -> Folder:
        """This run's scratch folder on shared storage."""
        return create_scratch_folder(self.spark)

    @cached_property
    def database(self) -> str:
        """This run's database, created on first use."""
        name = f"tidehouse_{uuid.uuid4().hex}"
        create_database(self.spark, name, (self.folder / "warehouse").path)
        _rehearsed_databases.get([]).append(name)
        return name

    @property
    def run(self) -> Run:
        """A streaming run that processes the entire export."""
        return Run(self.folder / "checkpoint")

    def table(self, name: str) -> Table:
        """Return a handle to a table in this run's database."""
        return Table(self.spark, f"{self.database}.{name}")

    def feed(self, source: str) -> Feed:
        """Build the feed for a source, restoring its warehouse table from the export."""
        return self.feeds([source])[0]

    def feeds(self, sources: Iterable[str]) -> list[Feed]:
        """Build a feed for each source, restoring the warehouse tables in parallel."""
        feeds = [
            Feed(name, self.export(name), self.table(name), DAY_COLUMNS[name])
            for name in sources
        ]
        parallel_map(
            lambda feed: feed.target.fill(self.warehouse_rows(feed.name), [ETL_DATE]),
            feeds,
        )
        return feeds

    def summarize(self, stream: DataFrame, summary: Summary) -> DataFrame:
        """Upsert a stream's summary into a new table and return the result."""
        results = SummaryTable(summary, self.table("results"))
        results.consume(stream, self.run)
        return results.read()

    def apply_rules(
        self, stream: DataFrame, windows: EvaluatedTimeWindows
    ) -> DataFrame:
        """Stage a stream, then write its window results. Lateness is unbounded, so windows close at end of input."""
        staging = self.folder / "events"
        output = self.folder / "output"
        self.run.to_folder(stream, staging)
        output.create(windows.over(staging.read(stream.schema)))
        return output.read()

    def replay(
        self,
        events: DataFrame,
        operator: OrderedOperator,
        is_valid: Column | None = None,
        ends: bool = True,
        table: Table | None = None,
    ) -> DataFrame:
        """Replay events through an operator and return its output, quarantining rows that fail ``is_valid``."""
        event_filter = (
            None
            if is_valid is None
            else EventFilter(is_valid, BatchOutput(self.folder / "set_aside"))
        )
        output = TableOutput(table) if table else BatchOutput(self.folder / "output")
        job = OrderedJob(operator, output, self.run, event_filter, cache_batches=False)
        job.consume(self.stream_in_order(events, operator.order))
        if ends:
            job.end_input()
        return output.read()

    def _path(self, name: str) -> str:
        return (self._exports / f"{name}.parquet").path
