"""Read delimited text files and load them into tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays
from pyspark.sql.types import StructType

from tidehouse.functions.text import parse_delimited_fields
from tidehouse.session import default_settings
from tidehouse.warehouse.folders import Folder, escape_glob
from tidehouse.warehouse.table import Table, Version

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "path string, modified timestamp, partition map<string, string>, separator string"
)
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 2


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    separator: str = "\t",
) -> DataFrame:
    """Read delimited files as one row per line, including blank and malformed lines.

    The CSV reader would skip blank lines and interpret quotes, so lines are split directly.
    A byte order mark at the start of a file is an encoding marker and is excluded from the first line.
    """
    with _limit_listing_parallelism(spark):
        lines = spark.read.text(path, lineSep="\n")
    return lines.select(*parse_delimited_fields(col("value"), schema, separator))


def load_delimited(
    table: Table,
    path: str | Sequence[str],
    partition: Mapping[str, str],
    separator: str = "\t",
    label: str | None = None,
) -> None:
    """Append delimited files to one partition, using the table's non-partition columns as the schema.

    The source files are left in place and are loaded again if passed again.
    """
    data_schema = StructType(
        [field for field in table.schema if field.name not in partition]
    )
    table.append_partition(
        read_delimited(table.spark, path, data_schema, separator), partition, label
    )
    log.info("%s: loaded text files into %s", table.name, dict(partition))


def load_new_files(
    table: Table, drop_folder: str, partition: Mapping[str, str], separator: str = "\t"
) -> int:
    """Load the files under ``drop_folder`` that the table has not yet ingested, and return the file count.

    Files are identified by path and modification time, so a file redelivered under the same name counts as new.
    Files must be delivered by atomic rename. They are recorded in the table's ledger before their data is
    written, and a load interrupted between the two steps is completed first, into its original partition.
    """
    table.partition_values(partition)
    spark = table.spark
    ledger = table.home / "_taken_files"
    resumed_count = sum(
        _load_ledger_files(table, ledger, label)
        for label in ledger.children()[-1:]
        if label[0] != "."
    )

    with _limit_listing_parallelism(spark) as num_tasks:
        listing_df = spark.read.load(
            drop_folder, "binaryFile", recursiveFileLookup=True
        )
    new_df = listing_df.select(
        "path", col("modificationTime").alias("modified")
    ).coalesce(num_tasks)
    if ledger.exists():
        ingested_df = spark.read.load(
            ledger.path, "parquet", _LEDGER_SCHEMA, recursiveFileLookup=True
        )
        new_df = new_df.join(ingested_df, new_df.columns, "left_anti")
    target = map_from_arrays(lit(list(partition)), lit(list(partition.values()))).cast(
        "map<string, string>"
    )
    label = f"files-{len(ledger.children()):012}-{uuid.uuid4().hex[:8]}"
    (ledger / label).publish(
        new_df.withColumns({"partition": target, "separator": lit(separator)}).hint(
            "rebalance"
        )
    )
    file_count = resumed_count + _load_ledger_files(table, ledger, label)
    log.info("%s: took %d new files from %s", table.name, file_count, drop_folder)
    return file_count


def _load_ledger_files(table: Table, ledger: Folder, label: str) -> int:
    """Load the files in ledger entry ``label`` and return the file count, or 0 if they are already loaded."""
    if Version(table, label).is_switched():
        return 0
    files = (ledger / label).read(StructType.fromDDL(_LEDGER_SCHEMA)).collect()
    if files:
        paths = [escape_glob(file.path) for file in files]
        load_delimited(table, paths, files[0].partition, files[0].separator, label)
    return len(files)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[int]:
    """Temporarily default file listing to a few tasks per core, and yield the effective task count.

    Spark would otherwise launch one task per path, and per-task result overhead far exceeds a file's metadata.
    """
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with default_settings(spark, {_LISTING_TASKS: str(num_tasks)}):
        yield int(spark.conf.get(_LISTING_TASKS))
