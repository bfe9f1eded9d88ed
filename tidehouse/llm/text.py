"""Flat byte and word array representations of a text column. Nulls are treated as empty strings."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tidehouse.llm.arrays import lengths_to_offsets, sequence_indices, find_true_runs


def byte_class(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that matches the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


WHITE_SPACE = byte_class(string.whitespace)
NON_ALPHANUMERIC = (np.arange(256) < 128) & ~byte_class(
    string.ascii_letters + string.digits
)
# UTF-8 continuation bytes: every byte of a character after the first.
CONTINUATION = np.arange(256) >> 6 == 2
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as a contiguous byte array with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a batch from an Arrow string or binary column."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the batch to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def lower(self) -> TextBatch:
        """Return a batch with ASCII letters converted to lowercase."""
        return TextBatch(LOWER_CASE[self.data], self.offsets)

    def split(
        self, separators: np.ndarray = WHITE_SPACE, cuts: np.ndarray | None = None
    ) -> WordBatch:
        """Split the texts into words on separator bytes, and also before each byte offset in ``cuts``."""
        in_word = ~separators[self.data]
        starts, lengths = find_true_runs(
            in_word, self.offsets if cuts is None else np.r_[self.offsets, cuts]
        )
        words = (
            TextBatch(self.data[in_word], lengths_to_offsets(lengths))
            .to_arrow()
            .dictionary_encode()
        )
        return WordBatch(
            words.indices.to_numpy(),
            np.searchsorted(starts, self.offsets),
            words.dictionary,
        )


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, dictionary-encoded as a flat array of vocabulary indices."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sequence_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]
