"""Per-document text statistics for quality rules and classifiers."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidehouse.llm import arrays
from tidehouse.llm.tasks import annotate
from tidehouse.llm.text import (
    CONTINUATION,
    WHITE_SPACE,
    TextBatch,
    WordBatch,
    byte_class,
)

REPEAT_WORDS = 5

_CHARACTER_CLASSES = {
    "word_chars": ~WHITE_SPACE & ~CONTINUATION,
    "n_symbols": byte_class("#*$%&|<>"),
    "n_punctuation": byte_class(string.punctuation),
    "n_capitals": byte_class(string.ascii_uppercase),
    "n_digits": byte_class(string.digits),
}
_WORD_AND_LINE_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
STATISTICS = (*_CHARACTER_CLASSES, *_WORD_AND_LINE_COUNTS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts for ``text``, replacing columns of the same names. All are 0 for null text.

    - ``n_words`` (whitespace-delimited), ``n_distinct_words``, and ``n_top_word`` (count of the most frequent word)
    - ``word_chars``: code points in words
    - ``n_symbols`` (any of ``#*$%&|<>``), and the ASCII-only ``n_punctuation``, ``n_capitals`` and ``n_digits``
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line)
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence
    """
    return annotate(
        docs, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def smoothed_ratio(numerator: str, denominator: str, damping: int = 1) -> Column:
    """Divide two count columns, adding ``damping`` to the denominator to avoid extreme values for short texts."""
    return col(numerator) / (col(denominator) + damping)


def _compute_statistics(texts: TextBatch) -> pa.RecordBatch:
    num_texts = len(texts.lengths)
    histogram = np.bincount(
        arrays.sequence_indices(texts.offsets) << 8 | texts.data,
        minlength=num_texts << 8,
    ).reshape(num_texts, 256)
    counts = {
        name: histogram[:, byte_mask].sum(axis=1)
        for name, byte_mask in _CHARACTER_CLASSES.items()
    }
    return pa.record_batch(
        counts
        | _word_counts(texts.split())
        | _line_counts(texts.split(byte_class("\n")))
    )


def _word_counts(words: WordBatch) -> dict[str, np.ndarray]:
    num_texts = len(words.counts)
    base = len(words.ids)
    # Rank (text, word) pairs so that n-grams from different texts never match.
    pair_keys, rank, counts = np.unique(
        words.texts * base + words.ids, return_inverse=True, return_counts=True
    )
    text_indices = pair_keys // max(base, 1)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, text_indices, counts)

    ngram_size = 1
    while ngram_size < REPEAT_WORDS:
        step = min(ngram_size, REPEAT_WORDS - ngram_size)
        _, rank, counts = np.unique(
            rank[:-step] * base + rank[step:], return_inverse=True, return_counts=True
        )
        ngram_size += step
    is_repeated = arrays.coverage_mask(
        np.flatnonzero(counts[rank] > 1), REPEAT_WORDS, base
    )
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(text_indices, minlength=num_texts),
        "n_top_word": top_word_counts,
        "n_repeat_words": np.bincount(words.texts[is_repeated], minlength=num_texts),
    }


def _line_counts(lines: WordBatch) -> dict[str, np.ndarray]:
    num_texts = len(lines.counts)
    base = len(lines.vocabulary) + 1
    distinct_lines = TextBatch.of(lines.vocabulary)
    has_word = np.logical_or.reduceat(
        ~WHITE_SPACE[distinct_lines.data], distinct_lines.offsets[:-1]
    )[lines.ids]
    text_indices = lines.texts[has_word]
    line_counts = np.bincount(text_indices, minlength=num_texts)
    distinct_counts = np.bincount(
        np.unique(text_indices * base + lines.ids[has_word]) // base,
        minlength=num_texts,
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}
