"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The *fingerprint* of a word window is the minimum hash of its k-grams, where k is half the window length. Equal
windows have equal fingerprints, so every shared span of at least one window is guaranteed to be found. Adjacent
windows usually share a fingerprint, so each document needs few lookups.

Benchmark fingerprints are sent to the tasks as a bounded-size bitmap, so the corpus is never shuffled. Each hit
is expanded to the candidate windows with that fingerprint, which are joined with the benchmark windows on
fingerprint and words. The result is therefore exact, for a benchmark of any size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tidehouse.llm import arrays
from tidehouse.llm.tasks import annotate, store, storing
from tidehouse.llm.text import NON_ALPHANUMERIC, TextBatch, WordBatch
from tidehouse.operators.skew import Lookup

_WINDOW = (
    "struct<start: long, length: long, fingerprint: long, hash: long, words: binary>"
)
_WINDOWS = f"n_words long, windows array<{_WINDOW}>"
_BITS_PER_WINDOW = 256
_MAX_BITMAP_CELLS = 2**22


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Report which words of each document match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. Each row has ``doc_id``,
    ``n_words``, ``n_hit``, the maximal ``spans`` of matched words, the sorted ``item_ids`` and ``contaminated``.

    Null texts have no words. Duplicate documents are each reported, and duplicate items count once. An item with
    a null id still matches but is omitted from ``item_ids``. Other columns are ignored.
    """
    return _compute_contamination(docs, benchmark, window_words).drop("text_hash")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    flagged = (
        _compute_contamination(docs, benchmark, window_words)
        .filter("contaminated")
        .select("doc_id", "text_hash")
        .distinct()
    )
    join_condition = expr(
        "docs.doc_id <=> found.doc_id AND xxhash64(docs.text) = found.text_hash"
    )
    return docs.alias("docs").join(
        store(flagged).alias("found"), join_condition, "left_anti"
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    join_key = struct("fingerprint", "words").alias("key")
    with storing(docs.sparkSession) as materialize:
        items = annotate(
            benchmark.select("item_id", "text"),
            partial(_item_windows, window_words),
            _WINDOWS,
        )
        item_windows = materialize(items.select("item_id", inline("windows")))
        texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        scanned = annotate(
            texts, _BenchmarkPrefilter.of(item_windows).suspect_windows, _WINDOWS
        ).drop("text")
        scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))

        lookup = Lookup(
            materialize(
                item_windows.groupBy(join_key).agg(
                    collect_set("item_id").alias("item_ids")
                )
            ),
            "key",
        )
        candidates = scanned.select("row", inline("windows")).select(
            "row", "start", "length", join_key
        )
        hits = materialize(
            lookup.attach(candidates, spread_by=["row"])
            .filter(col("item_ids").isNotNull())
            .drop("key")
        )
        matched_items = (
            hits.select("row", "item_ids")
            .distinct()
            .select("row", explode("item_ids").alias("item_id"))
        )
        item_ids = matched_items.groupBy("row").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        report = scanned.join(_merge_hit_spans(hits), "row", "left").join(
            item_ids, "row", "left"
        )
        return store(
            report.select(
                "doc_id",
                "text_hash",
                "n_words",
                zeroifnull("n_hit").alias("n_hit"),
                *(
                    coalesce(name, array()).alias(name)
                    for name in ("spans", "item_ids")
                ),
                col("n_hit").isNotNull().alias("contaminated"),
            )
        )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into ``spans``, and count their words as ``n_hit``."""
    window_spec = Window.partitionBy("row").orderBy("start", "length")
    end = col("start") + col("length")
    prev_end = F.max(end).over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    numbered = hits.withColumn("opens", col("start") > prev_end).withColumn(
        "span", count_if("opens").over(window_spec)
    )
    span_aggs = [
        F.min("start").alias("start"),
        (F.max(end) - F.min("start")).alias("length"),
    ]
    spans = numbered.groupBy("row", "span").agg(*span_aggs)
    return spans.groupBy("row").agg(
        F.sum("length").alias("n_hit"),
        sort_array(collect_list(struct("start", "length"))).alias("spans"),
    )


def winnow(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the fingerprint of each sliding window of ``length`` words."""
    ngram_size = (length + 1) // 2
    return arrays.low_bits(
        arrays.window_minima(
            arrays.window_hashes(word_hashes, ngram_size), length - ngram_size + 1
        )
    )


@dataclass(frozen=True)
class _BenchmarkPrefilter:
    """A benchmark's window ``lengths`` and a bitmap (at most 32 MiB) of its fingerprints and window hashes."""

    lengths: list[int]
    cells: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame) -> _BenchmarkPrefilter:
        """Build a prefilter for the given windows, with no false negatives and few false positives."""
        count, lengths = windows.agg(F.count("*"), collect_set("length")).first()
        cells = np.zeros(
            min(1 + count * _BITS_PER_WINDOW // 64, _MAX_BITMAP_CELLS), np.int64
        )
        bits = windows.select(explode(array("fingerprint", "hash")).alias("bit"))
        cell_index = (shiftright("bit", 6) % len(cells)).alias("cell")
        cell_masks = (
            bits.groupBy(cell_index)
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(sorted(lengths), cells)

    def suspect_windows(self, texts: TextBatch) -> pa.RecordBatch:
        """Return each document's candidate windows, whose fingerprint and window hash are both in the bitmap."""
        words = texts.lower().split(NON_ALPHANUMERIC)
        candidates = {}
        for length in self.lengths:
            fingerprints = winnow(words.hashes, length)
            runs = arrays.run_offsets(fingerprints)
            is_hit = self._holds(fingerprints[runs[:-1]])
            starts = arrays.concat_ranges(runs[:-1][is_hit], np.diff(runs)[is_hit])
            starts = starts[words.texts[starts] == words.texts[starts + length - 1]]
            candidates[length] = starts[
                self._holds(_fingerprint_windows(words, starts, length)[1])
            ]
        return _window_lists(words, candidates)

    def _holds(self, hashes: np.ndarray) -> np.ndarray:
        return self.cells[(hashes >> 6) % len(self.cells)] >> (hashes & 63) & 1 == 1


def _item_windows(window_words: int, texts: TextBatch) -> pa.RecordBatch:
    words = texts.lower().split(NON_ALPHANUMERIC)
    short_item_starts = {
        length: words.offsets[:-1][words.counts == length]
        for length in range(1, window_words)
    }
    return _window_lists(
        words,
        short_item_starts
        | {window_words: arrays.window_starts(words.offsets, window_words)},
    )


def _fingerprint_windows(
    words: WordBatch, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints and hashes of the windows at ``starts``."""
    hashes = words.hashes[(starts[:, None] + np.arange(length)).ravel()]
    return winnow(hashes, length)[::length], arrays.low_bits(
        arrays.window_hashes(hashes, length)[::length]
    )


def _window_lists(
    words: WordBatch, starts_by_length: dict[int, np.ndarray]
) -> pa.RecordBatch:
    """Group the given windows by text, and return each text's word count and window list."""
    parts = [np.empty((4, 0), np.int64)]
    for length, starts in starts_by_length.items():
        parts.append(
            np.stack(
                [
                    starts,
                    np.full_like(starts, length),
                    *_fingerprint_windows(words, starts, length),
                ]
            )
        )
    table = np.concatenate(parts, axis=1)
    start, length, fingerprint, hashes = table[:, np.argsort(table[0], kind="stable")]
    flat_words = words.vocabulary.take(words.ids[arrays.concat_ranges(start, length)])
    word_lists = pa.ListArray.from_arrays(arrays.lengths_to_offsets(length), flat_words)
    windows = pa.record_batch(
        {
            "start": start - words.offsets[words.texts[start]],
            "length": length,
            "fingerprint": fingerprint,
            "hash": hashes,
            "words": pc.binary_join(word_lists, b" "),
        }
    )
    windows_by_text = pa.ListArray.from_arrays(
        np.searchsorted(start, words.offsets), windows.to_struct_array()
    )
    return pa.record_batch({"n_words": words.counts, "windows": windows_by_text})
