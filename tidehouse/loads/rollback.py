"""Roll back loads after a given day, rewinding the watermarks so those days can be reloaded."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from tidehouse.loads.incremental import ETL_DATE
from tidehouse.loads.rules import LatestDayAbove
from tidehouse.session import parallel_map, union_all
from tidehouse.warehouse.table import Table

log = logging.getLogger(__name__)


def roll_back(
    tables: Sequence[tuple[Table, Sequence[str]]], last_good_day: str
) -> DataFrame:
    """Move each table's partitions after ``last_good_day`` to ``<table>_rolled_back``.

    ``tables`` holds ``(table, day_columns)`` pairs. Returns one row per table describing what was
    removed and the resulting state. Safe to retry after a failure: rows are backed up exactly once,
    before they are dropped.
    """
    return union_all(
        parallel_map(
            lambda table_spec: _roll_back_table(*table_spec, last_good_day), tables
        )
    )


def _roll_back_table(
    table: Table, day_columns: Sequence[str], last_good_day: str
) -> DataFrame:
    def get_count_and_watermark(df: DataFrame) -> tuple[int, str | None]:
        return df.agg(
            count("*"), F.max(LatestDayAbove(day_columns).change_day())
        ).first()

    table.finish_appends()
    partitions_to_drop = [
        values for values in table.partitions() if values[0] > last_good_day
    ]
    rows_removed, max_removed_day = get_count_and_watermark(
        table.read_partitions(partitions_to_drop)
    )
    if partitions_to_drop:
        # Label the backup with a hash of the file paths: a retry skips it, but reloaded days get a new backup.
        folders = map(table.partition_folder, partitions_to_drop)
        paths = sorted(
            (folder / name).path for folder in folders for name in folder.data_files()
        )
        backup = Table(table.spark, f"{table.name}_rolled_back").create(
            table.schema, [ETL_DATE]
        )
        backup.append(
            table.read_partitions(partitions_to_drop),
            f"rollback-{hashlib.sha256(str(paths).encode()).hexdigest()}",
        )
        table.forget_runs()
        table.drop_partitions(partitions_to_drop)
    log.info(
        "%s: removed %d partitions after %s",
        table.name,
        len(partitions_to_drop),
        last_good_day,
    )

    rows_after, watermark = get_count_and_watermark(table.read())
    return table.spark.range(1).select(
        lit(table.name.rpartition(".")[2]).alias("table_name"),
        lit(len(partitions_to_drop)).cast("bigint").alias("partitions_removed"),
        lit(rows_removed).cast("bigint").alias("rows_removed"),
        lit(rows_after).cast("bigint").alias("rows_after"),
        greatest(lit(watermark), lit(max_removed_day))
        .cast("string")
        .alias("watermark_before"),
        lit(watermark).cast("string").alias("watermark_after"),
    )
