"""Burrows-Wheeler transforms of text shards, merged by interleave refinement.

The merge follows Holt and McMillan (2014), with longest common prefixes (LCP) as in Egidi and Manzini (2017).
Shards are treated as cyclic, and suffixes are distinguished only up to a given depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tidehouse.llm.arrays import lengths_to_offsets

# Two ranks and an index must fit into one signed 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A shard's suffix array and the symbol preceding each suffix."""

    suffixes: np.ndarray
    preceding: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, depth: int) -> BurrowsWheelerTransform:
        """Sort a shard's suffixes by at least ``depth`` symbols, multiplying the prefix length in each pass."""
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
        index_bits = len(symbols).bit_length()
        rank, prefix_length = symbols.astype(np.int64), 1
        while True:
            rank_bits = max(int(rank.max()).bit_length(), 1)
            ranks_per_key = (63 - index_bits) // rank_bits
            keys = np.arange(len(symbols))
            for i in range(ranks_per_key):
                keys |= (
                    np.roll(rank, -i * prefix_length)
                    << index_bits + (ranks_per_key - 1 - i) * rank_bits
                )
            keys.sort()
            suffixes = keys & (1 << index_bits) - 1
            prefix_length *= ranks_per_key
            if prefix_length >= depth:
                return cls(suffixes, symbols[suffixes - 1])
            rank[suffixes] = lengths_to_offsets(np.diff(keys >> index_bits) != 0)

    def last_to_first(self) -> np.ndarray:
        """Return the LF mapping: for each suffix, the rank of the suffix that starts one symbol earlier."""
        ranks = np.empty_like(self.suffixes)
        ranks[np.argsort(self.preceding, kind="stable")] = np.arange(len(ranks))
        return ranks


def merge(
    transforms: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the concatenated shards.

    Suffixes are never compared directly. The *interleave* maps each merged rank to a row of a shard.
    Each pass buckets it by preceding symbol, extending the sorted prefix by one symbol. Adjacent suffixes that
    are still tied form a *block*, and the number of passes they share a block is their LCP, capped at ``depth``.
    """
    *bases, size = lengths_to_offsets(
        np.array([len(shard.suffixes) for shard in transforms])
    )
    preceding = np.concatenate([shard.preceding for shard in transforms])
    lf_mapping = np.concatenate(
        [
            shard.last_to_first() + base
            for shard, base in zip(transforms, bases, strict=True)
        ]
    )
    same_first_symbol = np.diff(np.sort(preceding, kind="stable")) == 0

    interleave = np.arange(size)
    block_ids = np.zeros(size, np.int32)
    lcp = np.zeros(size, np.min_scalar_type(depth))
    for _ in range(depth):
        # On one-byte symbols, a stable sort is a single counting pass.
        order = np.argsort(preceding.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave.take(order))
        prev_max_block_id = block_ids[-1]
        reordered_ids = block_ids.take(order)
        same_block = (reordered_ids[1:] == reordered_ids[:-1]) & same_first_symbol
        np.cumsum(~same_block, dtype=np.int32, out=block_ids[1:])
        lcp[1:] += same_block
        if block_ids[-1] == prev_max_block_id:
            lcp[1:][same_block] = depth
            break
    suffixes = np.concatenate(
        [shard.suffixes + base for shard, base in zip(transforms, bases, strict=True)]
    )
    return suffixes[interleave], lcp
