"""Helpers for building test data, comparing results and injecting job failures."""

import itertools
import os
import sys
import threading
import time
import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from tidehouse.plans.workspace import SCHEMAS
from tidehouse.sources.streams import read_parquet_stream
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.table import Table

# Test jobs are too short to benefit from the optimizing JIT compiler, and Hadoop spawns a process per local file.
SHORT_LIVED_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m" + (
    " -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds):
    """Convert epoch seconds to a naive datetime, preserving ``None``."""
    return (
        None if seconds is None else datetime(1970, 1, 1) + timedelta(seconds=seconds)
    )


def to_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from literal rows via Arrow, so that no Python workers are needed."""
    return spark.createDataFrame(to_arrow_table(list(rows), schema), schema)


def row_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def connect(data_dir):
    """Open a DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def count_rows_on_disk(table):
    """Count rows in all Parquet files under the table directory, including files it no longer references."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(urlparse(table.home.path).path).rglob("*.parquet")
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scan_metric(df, name):
    """Execute a shuffle-free query and return the named metric from its scan node."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(name)
        .value()
    )


def run_and_count_tasks(spark, job):
    """Run a job and return its result and the number of completed Spark tasks."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    return result, sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


class FileStreamSource:
    """A directory-backed streaming source that reads one Parquet file per micro-batch."""

    def __init__(self, spark, path, schema):
        self.spark = spark
        self.path = Path(path)
        self.schema = schema
        self.path.mkdir()
        self._clock = itertools.count(int(time.time()) - 3600)

    def deliver(self, *batches):
        for rows in batches:
            timestamp = next(self._clock)
            file = self.path / f"{timestamp}.parquet"
            pq.write_table(to_arrow_table(list(rows), self.schema), file)
            os.utime(file, (timestamp, timestamp))
        return self

    def stream(self):
        return read_parquet_stream(
            self.spark, str(self.path), self.schema, files_per_batch=1
        )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


class CrashInjector:
    """Injects a crash immediately after a durable step: a rename, marker write or ALTER statement."""

    def __init__(self, monkeypatch):
        self._steps_left = None
        self._lock = threading.RLock()
        self._watch(monkeypatch, Folder, "rename", lambda *_: True)
        self._watch(monkeypatch, Folder, "mark", lambda *_: True)
        self._watch(
            monkeypatch,
            Table,
            "_sql",
            lambda _, statement, *args: statement.startswith("ALTER"),
        )

    def after(self, num_steps, job):
        """Run a job, injecting a crash after ``num_steps`` durable steps. Return whether it crashed."""
        self._steps_left = num_steps
        try:
            job()
        except (SimulatedCrash, StreamingQueryException) as error:
            if "stopped for the test" not in str(error):
                raise
            return True
        finally:
            self._steps_left = None
        return False

    def at_every_step(self, job, check=lambda: None):
        """Crash and restart a job after each durable step until it completes, calling ``check`` after each crash."""
        for restarts in range(100):
            if not self.after(1, job):
                assert restarts > 0, "the job was never interrupted"
                return
            check()
        raise AssertionError("the job makes no progress")

    def _watch(self, monkeypatch, target_class, method_name, is_durable):
        original = getattr(target_class, method_name)

        def wrapper(*args):
            if self._steps_left is None or not is_durable(*args):
                return original(*args)
            with self._lock:
                result = original(*args) if self._steps_left > 0 else None
                self._steps_left -= 1
                if self._steps_left <= 0:
                    raise SimulatedCrash("stopped for the test")
                return result

        monkeypatch.setattr(target_class, method_name, wrapper)
