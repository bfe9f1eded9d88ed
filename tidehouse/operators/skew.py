"""Hot key detection, and joins and writes for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

BROADCAST_BYTES = 64 * 2**20
# Hash table overhead per entry, excluding the row itself.
_ENTRY_BYTES = 32


def find_hot_keys(rows: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows, ignoring rows with a null key.

    The output contains the key, its exact ``record_count`` and ``total_records``. A first pass finds
    a superset of at most 2 / ``min_share`` candidates in constant memory, and a second counts only
    those, so the long tail of keys is never shuffled.
    """
    keys = rows.select(key).filter(col(key).isNotNull())
    candidates = keys.freqItems([key], min_share / 2).first()[0]
    counts = keys.groupBy(when(col(key).isin(candidates), col(key)).alias(key)).count()
    counts_with_total = counts.agg(
        collect_list(struct(key, col("count").alias("record_count"))).alias("counts"),
        F.sum("count").alias("total_records"),
    )
    is_hot = col(key).isNotNull() & (
        col("record_count") / col("total_records") >= min_share
    )
    return counts_with_total.select(inline("counts"), "total_records").filter(is_hot)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits in ``BROADCAST_BYTES``, estimating size from each row's string representation."""
    size_bytes = rows.agg(
        F.sum(octet_length(struct("*").cast("string")) + _ENTRY_BYTES)
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


class Lookup:
    """A dimension table of any size, unique by ``key``, for joining to facts that may be skewed.

    The dimension's size is estimated once, on construction. Every join reads it again, so cache it.
    """

    def __init__(self, dimension: DataFrame, key: str) -> None:
        self._dimension = dimension
        self._key = key
        self._is_small = fits_broadcast(dimension)

    def attach(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Left-join the dimension to the facts, using a broadcast join if it is small enough.

        Otherwise facts are salted by a hash of ``spread_by``. Only the distinct (key, salt) pairs are
        joined to the dimension, so each dimension row is replicated only for the salts that occur
        with its key. Facts with a null or unmatched key are distributed like all others.
        """
        if self._is_small:
            return facts.join(broadcast(self._dimension), self._key, "left")
        num_salts = facts.sparkSession.sparkContext.defaultParallelism * 4
        salted_facts = facts.withColumn(
            "_salt", pmod(xxhash64(*spread_by), lit(num_salts))
        )
        salted_dimension = (
            salted_facts.select(self._key, "_salt")
            .distinct()
            .join(self._dimension, self._key)
        )
        return salted_facts.join(salted_dimension, [self._key, "_salt"], "left").drop(
            "_salt"
        )


def split_by_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large table into rows that ``changes`` may affect and unaffected rows.

    The size of the changed keys is estimated first. If they fit in ``BROADCAST_BYTES``, the table is
    split without a shuffle. Otherwise all rows are treated as affected, since splitting would shuffle
    the table anyway. Key comparison is null-safe.
    """
    changed_keys = changes.select(*(col(key).alias(f"_changed_{key}") for key in keys))
    if not fits_broadcast(changed_keys):
        return stored, stored.filter(lit(False))
    broadcast_keys = broadcast(changed_keys)
    join_condition = [col(key).eqNullSafe(col(f"_changed_{key}")) for key in keys]
    return stored.join(broadcast_keys, join_condition, "left_semi"), stored.join(
        broadcast_keys, join_condition, "left_anti"
    )


def cluster_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows before a partitioned write to avoid small files and split large partitions."""
    return rows.hint("rebalance", *partition_by)
