"""Merge jobs for current-state tables, SCD Type 2 history and deduplication.

Each merge creates its keyed table if needed and writes only the changed rows, in one atomic commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidehouse.loads.incremental import ETL_DATE
from tidehouse.operators import changes
from tidehouse.operators.skew import cluster_for_write, split_by_keys
from tidehouse.session import caching
from tidehouse.warehouse.folders import materialize
from tidehouse.warehouse.keyed import DELETED_COLUMN, KeyedTable
from tidehouse.warehouse.table import Table

BASE_VERSION = "base_version"


def build_current(
    current: Table, rows: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> None:
    """Replace the table's contents with the latest row for each key."""
    is_new = not current.exists()
    latest_df = changes.get_latest_per_key(rows, keys, recency)
    table = KeyedTable(current, keys).create(rows.schema)
    table.write(
        latest_df
        if is_new
        else _action_to_delete_flag(
            changes.diff_snapshot(table.read(), latest_df, keys)
        )
    )


def upsert_current(
    current: Table, increment: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Upsert the latest row for each key in ``increment`` into the table.

    Returns the upserted rows, with an ``action`` column marking each as updated or inserted.
    """
    table = KeyedTable(current, keys).create(increment.schema)
    with caching() as cache:
        latest_df = cache(changes.get_latest_per_key(increment, keys, recency))
        affected_df, _ = split_by_keys(table.read(), latest_df, keys)
        upserted_df = materialize(
            changes.upsert(affected_df, latest_df, keys).filter(col("action") != "kept")
        )
    table.write(upserted_df.drop("action"))
    return upserted_df


def merge_snapshot(
    current: Table, snapshot: DataFrame, change_log: Table, keys: Sequence[str]
) -> DataFrame:
    """Sync a table to a full snapshot of its source, logging and returning the changes.

    The change log is partitioned by the table version the diff was computed against, so a retry
    overwrites its own entry instead of duplicating it. Changes are applied from the log, which
    keeps the log and table consistent even if the source changes during the merge.
    """
    table = KeyedTable(current, keys).create(snapshot.schema)
    partition_spec = {BASE_VERSION: table.state()}
    diff_df = changes.diff_snapshot(table.read(), snapshot, keys)
    change_log.create(diff_df.withColumn(BASE_VERSION, lit("")).schema, [BASE_VERSION])
    change_log.overwrite_partition(diff_df, partition_spec)
    logged_df = change_log.read_partition(partition_spec).drop(BASE_VERSION)
    table.write(_action_to_delete_flag(logged_df))
    return logged_df


def merge_history(
    history: Table, rows: DataFrame, keys: Sequence[str], day_column: str
) -> None:
    """Merge changed rows into an SCD Type 2 table with ``valid_from`` and ``valid_to`` columns.

    A late-arriving change splits the version it falls into, so the merge is idempotent and
    independent of arrival order.
    """
    states_df = changes.select_dated_states(rows, day_column)
    table = KeyedTable(history, [*keys, "valid_from"])
    is_new = not history.exists()
    incoming_versions_df = changes.build_version_history(states_df, keys)
    table.create(incoming_versions_df.schema)
    if is_new:
        table.write(incoming_versions_df)
        return
    with caching() as cache:
        affected_df = cache(split_by_keys(table.read(), cache(states_df), keys)[0])
        versions_df = changes.build_version_history(
            states_df.unionByName(affected_df.select(*states_df.columns)), keys
        )
        table.write(versions_df.subtract(affected_df.select(*versions_df.columns)))


def remove_repeats(table: Table) -> None:
    """Deduplicate a table, keeping each row in the partition where it was first loaded.

    Only partitions that lose rows are rewritten. Retained rows never move between partitions, so
    the table stays complete throughout the partition swap.
    """
    existing_df = table.read()
    with caching() as cache:
        deduped_df = cache(changes.deduplicate_across_loads(existing_df, ETL_DATE))
        changed_counts_df = (
            existing_df.groupBy(ETL_DATE)
            .count()
            .exceptAll(deduped_df.groupBy(ETL_DATE).count())
        )
        etl_dates = [row[ETL_DATE] for row in changed_counts_df.collect()]
        if etl_dates:
            output_df = cluster_for_write(
                deduped_df.filter(col(ETL_DATE).isin(etl_dates)), [ETL_DATE]
            )
            table.switch(
                table.stage(output_df),
                replacing=[(etl_date,) for etl_date in etl_dates],
            )


def _action_to_delete_flag(diff_df: DataFrame) -> DataFrame:
    return diff_df.withColumn(DELETED_COLUMN, col("action") == "delete").drop("action")
