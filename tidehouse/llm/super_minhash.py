"""Shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tidehouse.llm import arrays
from tidehouse.llm.text import TextBatch

# A slot stores a rank in its high bits and a random fraction in its low bits. Ranks fit in one byte.
MAX_SLOTS = 256
_FRACTION_BITS = 48
_MATRIX_COLUMNS = 512
_EMPTY_SLOT = MAX_SLOTS << _FRACTION_BITS


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 63-bit fingerprints of the distinct shingles of each text in a batch."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, shingle_size: int) -> ShingleSets:
        """Build shingles of ``shingle_size`` lowercased words. A shorter, non-blank text yields one shingle."""
        words = texts.lower().split()
        padded_offsets = arrays.lengths_to_offsets(
            np.maximum(words.counts, shingle_size) * (words.counts > 0)
        )
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = (
            words.hashes
        )
        starts = arrays.window_starts(padded_offsets, shingle_size)
        keys = arrays.low_bits(
            arrays.window_hashes(padded_hashes, shingle_size)[starts]
        )
        offsets = np.searchsorted(starts, padded_offsets)
        for start, stop in pairwise(offsets):
            keys[start:stop].sort()
        distinct_indices = arrays.run_offsets(arrays.sequence_indices(offsets), keys)[
            :-1
        ]
        return cls(keys[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return [self.keys[start:stop] for start, stop in pairwise(self.offsets)]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes for the sets indexed by ``left`` and ``right``."""
        _, runs, shingle_ids = arrays.group_hashes(self.keys)
        is_shared = np.diff(runs) > 1
        rows = arrays.sequence_indices(self.offsets)
        cols = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[shingle_ids]
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
            incidence = np.zeros((len(self.sizes), _MATRIX_COLUMNS), np.float32)
            in_block = (start <= cols) & (cols < start + _MATRIX_COLUMNS)
            incidence[rows[in_block], cols[in_block] - start] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        return np.where(left[:, None] == right, self.sizes[right], intersection_sizes)


def compute_signatures(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Return one signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element seeds its own Fisher-Yates permutation of the slots and yields the candidate ``rank + fraction``
    for the slot at each rank; each slot keeps its minimum. An element cannot have a low rank in many slots, so the
    estimate has lower variance than with independent hashes. Permutations advance one rank at a time, and a set
    stops once all its slots are filled, since later ranks cannot lower them. Most sets thus need one or two ranks.
    """
    signatures = np.full((len(sets.sizes), num_slots), _EMPTY_SLOT)
    set_ids = arrays.sequence_indices(sets.offsets)
    element_ids = np.arange(len(sets.keys))
    permutations = np.tile(np.arange(num_slots, dtype=np.uint8), len(element_ids))
    for rank in range(num_slots):
        if not len(element_ids):
            break
        hashes = arrays.mix64(
            sets.keys[element_ids].view(np.uint64)
            + np.uint64(rank * arrays.GOLDEN_GAMMA % 2**64)
        )
        current_pos = element_ids * num_slots + rank
        swap_pos = current_pos + (
            (hashes >> _FRACTION_BITS).view(np.int64) * (num_slots - rank)
            >> 64 - _FRACTION_BITS
        )
        slots = permutations[swap_pos]
        permutations[swap_pos] = permutations[current_pos]
        candidates = rank << _FRACTION_BITS | arrays.low_bits(hashes, _FRACTION_BITS)
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slots, candidates)
        set_offsets = arrays.run_offsets(set_ids)
        is_active = np.repeat(
            (signatures[set_ids[set_offsets[:-1]]] == _EMPTY_SLOT).any(axis=1),
            np.diff(set_offsets),
        )
        set_ids = set_ids[is_active]
        element_ids = element_ids[is_active]
    return signatures
