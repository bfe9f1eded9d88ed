"""Varint encoding for blocks of integers, so that each integer costs a few bytes in a shuffle instead of a row.

Each byte holds seven bits of the value, least significant first. The high bit is the continuation flag.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidehouse.llm.arrays import lengths_to_offsets
from tidehouse.llm.text import TextBatch


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each block of integers as one binary value."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << bits
    encoded = np.empty((len(remaining), widths.max(initial=1)), np.uint8)
    for byte_index in range(encoded.shape[1]):
        encoded[:, byte_index] = remaining.astype(np.uint8) | 128
        remaining >>= 7
    data = encoded[np.arange(encoded.shape[1], dtype=np.uint8) < widths[:, None]]
    ends = lengths_to_offsets(widths)
    data[ends[1:] - 1] &= 127
    return TextBatch(data, ends[offsets]).to_arrow()


def unpack(blocks: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode blocks into a flat integer array and block offsets. Null blocks are treated as empty."""
    packed = TextBatch.of(blocks)
    last_indices = np.flatnonzero(packed.data < 128)
    widths = np.diff(last_indices, prepend=-1)
    values = packed.data[last_indices].astype(np.int64)
    for lookback in range(1, widths.max(initial=1)):
        extended = (
            values << 7 | packed.data.take(last_indices - lookback, mode="clip") & 127
        )
        values = np.where(widths > lookback, extended, values)
    return values, np.searchsorted(last_indices, packed.offsets)
