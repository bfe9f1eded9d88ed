"""SparkSession setup, and helpers for concurrency, caching and temporary session state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same plans. These two settings allow generated code to be reused across batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
HIVE_SETTINGS = {
    "spark.sql.catalogImplementation": "hive",
    "spark.hadoop.hive.exec.dynamic.partition.mode": "nonstrict",
}
# Cached data is too short-lived to be worth compressing, and a small cached result should not
# be written as one file per shuffle partition.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "tidehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def parallel_map(
    func: Callable[[Item], Result], items: Iterable[Item], at_once: int = 8
) -> list[Result]:
    """Apply ``func`` to independent items concurrently, so that small Spark jobs do not leave cores idle.

    Every call runs to completion even if another fails; the first exception in input order is then raised.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(*steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using ``parallel_map``."""
    return parallel_map(lambda step: step(), steps)


@contextmanager
def caching() -> Iterator[Materializer]:
    """Yield a function that persists DataFrames, and unpersist them on exit.

    Cached DataFrames keep their lineage, so a lost executor only causes recomputation.
    """
    with ExitStack() as stack:

        def cache(rows: DataFrame) -> DataFrame:
            stack.callback(rows.unpersist)
            with default_settings(rows.sparkSession, _CACHE_SETTINGS):
                return rows.persist()

        yield cache


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    with ExitStack() as stack:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield


@contextmanager
def temporary_view(rows: DataFrame) -> Iterator[str]:
    """Register a DataFrame as a temporary view, yield the view's name and drop it on exit."""
    name = f"view_{uuid.uuid4().hex}"
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)
