"""Plans that apply each kind of window function to count windows over the readings stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    count,
    lit,
    struct,
    transform,
)

from tidehouse.operators.count_windows import CountWindows
from tidehouse.operators.readings import ARRIVAL_ORDER, has, totals, with_reading_value
from tidehouse.operators.window_rules import FiredWindows
from tidehouse.plans.workspace import Workspace

# Separates a window's sum from its elements in a summary line; Chinese for "contains this data".
SUMMARY_LABEL = ":包含这些数据=>"


def count_window_reduce(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """Reduce every ``size`` consecutive string readings to their sum as a string."""

    def add(left: Column, right: Column) -> Column:
        return (left.cast("bigint") + right.cast("bigint")).cast("string")

    def evaluate(windows: FiredWindows) -> DataFrame:
        return windows.reduce(
            col("value").cast("string"),
            add,
            windows.last("event_id").alias("last_event_id"),
        )

    return _replay_count_windows(spark, data_dir, evaluate, size)


def count_window_aggregate(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Sum every ``size`` consecutive readings across the whole stream."""
    return _replay_count_windows(spark, data_dir, totals, size)


def keyed_count_window(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Sum every ``size`` consecutive readings per source."""
    return _replay_count_windows(spark, data_dir, totals, size, keys=["source_id"])


def count_window_apply(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return one row per reading in each complete window, with its position in the window."""

    def number_elements(elements: Column) -> Column:
        return transform(
            elements, lambda element, index: element.withField("element_no", index + 1)
        )

    def evaluate(windows: FiredWindows) -> DataFrame:
        exploded = windows.apply(
            struct("event_id", col("value").alias("reading_value")), number_elements
        )
        return exploded.select("event_id", "window_no", "element_no", "reading_value")

    return _replay_count_windows(spark, data_dir, evaluate, size)


def count_window_process(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Summarize each complete window in one line containing its sum and raw readings."""

    def build_summary(readings: Column) -> list[Column]:
        total = aggregate(
            readings,
            lit(0).cast("bigint"),
            lambda acc, reading: acc + reading.cast("int"),
        )
        summary = concat(
            total.cast("string"),
            lit(f"{SUMMARY_LABEL}["),
            array_join(readings, ", "),
            lit("]"),
        )
        return [total.alias("reading_sum"), summary.alias("summary")]

    return _replay_count_windows(
        spark, data_dir, lambda windows: windows.process("reading", build_summary), size
    )


def sliding_count_window(
    spark: SparkSession, data_dir: str, size: int = 2, slide: int = 1
) -> DataFrame:
    """Sum the last ``size`` readings every ``slide`` events across the whole stream."""

    def evaluate(windows: FiredWindows) -> DataFrame:
        return _aggregate_sliding_windows(windows).select(
            "event_id", "event_no", "event_count", "reading_sum"
        )

    return _replay_count_windows(spark, data_dir, evaluate, size, slide)


def keyed_sliding_count_window(
    spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2
) -> DataFrame:
    """Compute the sum and maximum of the last ``size`` readings every ``slide`` events per source."""
    return _replay_count_windows(
        spark, data_dir, _aggregate_sliding_windows, size, slide, keys=["source_id"]
    )


def _aggregate_sliding_windows(windows: FiredWindows) -> DataFrame:
    return windows.aggregate(
        F.max("event_no").alias("event_no"),
        windows.last("event_id").alias("event_id"),
        count("*").alias("event_count"),
        F.sum("value").alias("reading_sum"),
        F.max("value").alias("reading_max"),
    ).drop("window_no")


def _replay_count_windows(
    spark: SparkSession,
    data_dir: str,
    evaluate: Callable[[FiredWindows], DataFrame],
    size: int,
    slide: int | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    events = with_reading_value(
        workspace.export("number_events").select(*keys, *ARRIVAL_ORDER, "reading")
    )
    return workspace.replay(
        events, CountWindows(size, evaluate, ARRIVAL_ORDER, keys, slide), has(*keys)
    )
