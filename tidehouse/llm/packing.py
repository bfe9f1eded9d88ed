"""Packing of document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing. Nearly
full bins are closed. Underfull bins become the items of the next level, where several groups are merged, until a
single group remains. Only lengths are shuffled; token ids are joined back afterwards if needed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tidehouse.llm.tasks import map_groups, store, storing


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can hold it. Return each item's bin and offset.

    A bin's id is the index of its first item.
    """
    bins_by_residual: defaultdict[int, list[int]] = defaultdict(list)
    residuals, bins, offsets = [], [], []
    for item_idx, length in enumerate(lengths):
        bin_id, residual = item_idx, capacity
        if (best_idx := bisect_left(residuals, length)) < len(residuals):
            residual = residuals[best_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_idx]
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - residual)
    return bins, offsets


@dataclass(frozen=True)
class SequencePacker:
    """Packs pieces into sequences of up to ``capacity`` tokens, closing those with at most ``slack`` tokens free.

    Each task packs about ``group_items`` items, and ``fan_in`` groups are merged at each level. To maintain that
    bound, a group promotes at most ``group_items // fan_in`` bins, emptiest first. Closing the rest costs nothing:
    best fit leaves at most one bin half empty, and only such a bin can be merged into another.
    """

    capacity: int = 4096
    slack: int = 8
    group_items: int = 50_000
    fan_in: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.group_items:
            raise ValueError("fan_in must lie between 2 and group_items")

    def place(self, pieces: DataFrame) -> DataFrame:
        """Assign a ``sequence_id`` and contiguous ``offset`` to rows with a ``length``, overwriting those columns.

        Duplicate rows are placed individually. Ties in length are broken by input order.
        A length that is null, negative or above the capacity raises an error.
        """
        pieces = pieces.drop("sequence_id", "offset")
        with storing(pieces.sparkSession) as materialize:
            indexed = materialize(
                pieces.select(
                    struct("*").alias("row"),
                    monotonically_increasing_id().alias("item"),
                )
            )
            items = indexed.select(
                "item", col("row.length").cast("long").alias("length")
            )
            num_groups = 1 + indexed.count() // self.group_items
            items, levels = (
                items.withColumn("group", pmod(xxhash64("item"), lit(num_groups))),
                [],
            )
            while True:
                schema = (
                    "item long, bin long, offset long, group long, open_length long"
                )
                levels.append(
                    materialize(map_groups(items, "group", self._pack_group, schema))
                )
                if num_groups == 1:
                    break
                num_groups = -(-num_groups // self.fan_in)
                open_bins = levels[-1].filter(col("open_length").isNotNull())
                parent_group = (col("group") % num_groups).alias("group")
                items = open_bins.select(
                    "item", col("open_length").alias("length"), parent_group
                )

            placements = levels.pop()
            while levels:
                placements = _remap_placements(levels.pop(), placements)
            return store(
                indexed.join(placements, "item").select(
                    "row.*", col("bin").alias("sequence_id"), "offset"
                )
            )

    def _pack_group(self, group: pa.Table) -> pa.Table:
        """Return each item's bin and offset, with ``open_length`` set on the first item of each promoted bin."""
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].fill_null(-1).to_numpy()
        if lengths.min() < 0 or lengths.max() > self.capacity:
            raise ValueError(
                f"every piece needs a length between 0 and {self.capacity}"
            )
        bins, offsets = best_fit(lengths.tolist(), self.capacity)
        bin_loads = np.bincount(bins, lengths, len(bins)).astype(np.int64)
        underfull = np.flatnonzero(
            (bins == np.arange(len(bins))) & (bin_loads < self.capacity - self.slack)
        )
        is_closed = np.ones(len(bins), bool)
        is_closed[
            underfull[
                np.argsort(bin_loads[underfull], kind="stable")[
                    : self.group_items // self.fan_in
                ]
            ]
        ] = False
        return pa.table(
            {
                "item": group["item"],
                "bin": group["item"].take(bins),
                "offset": offsets,
                "group": group["group"],
                "open_length": pa.array(bin_loads, mask=is_closed),
            }
        )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of placed pieces into one row per sequence.

    Each row has ``sequence_id``, ``ids`` and the ``pieces`` metadata needed to build attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        )
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def _remap_placements(placements: DataFrame, parent_placements: DataFrame) -> DataFrame:
    """Update the bin and offset of items whose bin was merged into another at a higher level."""
    bin_mapping = parent_placements.select(
        col("item").alias("bin"),
        col("bin").alias("new_bin"),
        col("offset").alias("shift"),
    )
    return placements.join(bin_mapping, "bin", "left").select(
        "item",
        coalesce("new_bin", "bin").alias("bin"),
        (col("offset") + zeroifnull("shift")).alias("offset"),
    )
