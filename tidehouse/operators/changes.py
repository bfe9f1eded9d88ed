"""Change processing for keyed rows: latest state, upserts, snapshot diffs and version history.

All reductions use partial (map-side) aggregation before the shuffle, so hot keys and heavily
duplicated rows do not cause task skew. Comparisons are null-safe, and nulls sort first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tidehouse.functions.days import is_valid_day

COPIES_PER_BUNDLE = 10_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the ``recency`` columns, breaking ties on the remaining columns."""
    tiebreakers = [column for column in df.columns if column not in (*keys, *recency)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*recency, *tiebreakers)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def upsert(current: DataFrame, increment: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``increment`` into ``current``. Both inputs must be unique by key.

    The ``action`` column marks each row as inserted, updated or kept.
    """
    old, new = col("_old"), col("_new")
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return _select_change_rows(
        _pair_old_and_new(current, increment, keys), keys, action
    )


def diff_snapshot(
    current: DataFrame, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that turn ``current`` into ``snapshot``. Both inputs must be unique by key.

    ``action`` is insert, update or delete. A delete contains the values of the removed row.
    """
    old, new = col("_old"), col("_new")
    action = (
        when(new.isNull(), "delete").when(old.isNull(), "insert").otherwise("update")
    )
    changed_df = _pair_old_and_new(current, snapshot, keys).filter(~old.eqNullSafe(new))
    return _select_change_rows(changed_df, keys, action)


def count_row_occurrences(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count each distinct row, compared on the source columns, as ``source_rows`` and ``warehouse_rows``."""
    in_source = col("_in_source")
    combined_df = source.withColumn("_in_source", lit(True)).unionByName(
        warehouse.select(*source.columns, lit(False).alias("_in_source"))
    )
    return combined_df.groupBy(*source.columns).agg(
        count_if(in_source).alias("source_rows"),
        count_if(~in_source).alias("warehouse_rows"),
    )


def missing_rows(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the source rows missing from the warehouse, preserving duplicates (multiset difference).

    ``exceptAll`` returns the same rows but materializes all copies of a row in one task's memory.
    This version distributes the copies across tasks in chunks.
    """
    missing_count = col("source_rows") - col("warehouse_rows")
    chunk_starts = sequence(
        lit(1).cast("bigint"), missing_count, lit(COPIES_PER_BUNDLE)
    )
    chunks_df = (
        count_row_occurrences(source, warehouse)
        .filter(missing_count > 0)
        .withColumn("_from", explode(chunk_starts))
    )
    copy_indices = sequence(
        "_from", least(col("_from") + (COPIES_PER_BUNDLE - 1), missing_count)
    )
    # Set the partition count explicitly, or AQE would coalesce the chunks based on their pre-explode size.
    repartitioned_df = chunks_df.repartition(
        source.sparkSession.sparkContext.defaultParallelism, *source.columns, "_from"
    )
    return repartitioned_df.withColumn("_copy", explode(copy_indices)).select(
        *source.columns
    )


def deduplicate_across_loads(df: DataFrame, load_column: str) -> DataFrame:
    """Deduplicate on all columns except ``load_column``, keeping the row from the earliest load."""
    dedup_columns = [column for column in df.columns if column != load_column]
    return (
        df.groupBy(*dedup_columns)
        .agg(F.min(load_column).alias(load_column))
        .select(*df.columns)
    )


def select_dated_states(df: DataFrame, day_column: str) -> DataFrame:
    """Filter to rows with a valid day and rename ``day_column`` to ``valid_from``."""
    return df.filter(is_valid_day(col(day_column))).withColumnRenamed(
        day_column, "valid_from"
    )


def build_version_history(states_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history: number each key's versions and set ``valid_to`` to the next ``valid_from``.

    Each key keeps one version per ``valid_from``, the one with the greatest attribute values. This
    limits each window partition to one row per day.
    """
    window_spec = Window.partitionBy(*keys).orderBy("valid_from")
    attributes = [
        column for column in states_df.columns if column not in (*keys, "valid_from")
    ]
    return get_latest_per_key(states_df, [*keys, "valid_from"], attributes).select(
        *keys,
        "valid_from",
        lead("valid_from").over(window_spec).alias("valid_to"),
        row_number().over(window_spec).alias("version_no"),
        *attributes,
    )


def _pair_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    values = struct(*(column for column in new_df.columns if column not in keys))
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys).alias("_key")
    joined_df = old_df.select(join_key, values.alias("_old")).join(
        new_df.select(join_key, values.alias("_new")), "_key", "full"
    )
    return joined_df.select("_key.*", "_old", "_new")


def _select_change_rows(
    joined_df: DataFrame, keys: Sequence[str], action: Column
) -> DataFrame:
    resolved_df = joined_df.select(
        *keys, coalesce("_new", "_old").alias("_row"), action.alias("action")
    )
    return resolved_df.select(*keys, "_row.*", "action")
