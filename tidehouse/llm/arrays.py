"""Vectorised building blocks for the work inside a task.

Many short sequences are held as one flat array plus *offsets*: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths start when laid end to end, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """For every value, the number of the sequence that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_sequences(
    lengths: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut sequences into pieces of at most ``longest``: each piece's sequence, start within it and length."""
    counts = -(-lengths // longest)
    sequence = np.repeat(np.arange(len(lengths)), counts)
    start = concat_ranges(np.zeros_like(counts), counts) * longest
    return sequence, start, np.minimum(lengths[sequence] - start, longest)


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive sequences that together hold at most ``limit`` values; a longer one stands alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs within which none of the columns changes."""
    starts_run = np.ones(len(columns[0]) + 1, bool)
    starts_run[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(starts_run)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable order of evenly spread, non-negative integers, a few times faster than ``argsort`` finds it.

    Each is sorted with its place in its low bits. That leaves next to nothing for an exact second sort to move.
    """
    place_bits = len(hashes).bit_length()
    lost_bits = max(int(hashes.max(initial=0)).bit_length() + place_bits - 63, 0)
    order = (
        np.sort(hashes >> lost_bits << place_bits | np.arange(len(hashes)))
        & (1 << place_bits) - 1
    )
    return order[np.argsort(hashes[order], kind="stable")] if lost_bits else order


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of some hashes, the offsets of equal ones in that order, and each one's rank among the distinct."""
    order = argsort_hashes(hashes)
    runs = run_offsets(hashes[order])
    ranks = np.empty_like(order)
    ranks[order] = sequence_indices(runs)
    return order, runs, ranks


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the maximal runs of True that stay within one sequence."""
    edge = np.ones(len(mask) + 1, bool)
    edge[1:-1] = mask[1:] != mask[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    is_true = mask[edges[:-1]]
    return edges[:-1][is_true], np.diff(edges)[is_true]


def coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Which of ``size`` places lie in at least one of some ranges, which may overlap."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, np.int32(1))
    np.add.at(change, starts + lengths, np.int32(-1))
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """The places from which ``width`` values lie within one sequence."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 bits that look random. Different integers stay different."""
    bits = values.astype(np.uint64)
    bits += np.uint64(GOLDEN_GAMMA)
    bits ^= bits >> 30
    bits *= _MIX_FIRST
    bits ^= bits >> 27
    bits *= _MIX_SECOND
    bits ^= bits >> 31
    return bits


def low_bits(hashes: np.ndarray, bits: int = 63) -> np.ndarray:
    """Part of each hash as a non-negative signed integer."""
    return hashes.view(np.int64) & ((1 << bits) - 1)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values, in a number of passes logarithmic in the width."""
    hashes, reach = values.astype(np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        hashes = hashes[:-step] * (mix64(np.array([reach])) | 1) + hashes[step:]
        reach += step
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values
