"""Relay a stream of text lines to a log folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tidehouse.streaming.runs import Run
from tidehouse.warehouse.folders import Folder


def relay_lines(lines: DataFrame, output: Folder, run: Run) -> None:
    """Write every non-null ``line`` exactly once and unchanged, with its length in UTF-8 bytes.

    To limit the micro-batch size, set ``files_per_batch`` on the source.
    """
    non_null_lines = lines.filter(col("line").isNotNull())
    run.to_folder(
        non_null_lines.withColumn("byte_count", octet_length("line").cast("bigint")),
        output,
    )
