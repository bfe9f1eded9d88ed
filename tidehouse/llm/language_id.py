"""Document language identification with a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from tidehouse.llm import arrays
from tidehouse.llm.byte_cnn import PADDING, MAX_FILTER_WIDTH, Adam, ByteCNN
from tidehouse.llm.sampling import draw, is_sample_candidate
from tidehouse.llm.tasks import annotate, store
from tidehouse.llm.text import TextBatch
from tidehouse.operators.skew import Lookup

UNDETERMINED = "und"
WINDOW_BYTES = 128

_TRAINING_WINDOWS = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier. ``languages`` holds the label for each of the network's classes."""

    languages: list[str]
    network: ByteCNN

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_per_language: int = 1000,
        max_examples: int = 20_000,
        excerpt_length: int = 1024,
        steps: int = 600,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on a bounded sample of the rows with a non-null ``lang`` and at least one letter in ``text``.

        The sample has at most ``max_per_language`` texts per language and ``max_examples`` in total, each cut to a
        random excerpt of ``excerpt_length`` characters. Sampling is hash-based, so the same rows give the same model
        regardless of partitioning. Each training step samples languages uniformly.
        """
        sample_key = draw("doc_id", "text", lit(seed))
        labelled = examples.filter(col("lang").isNotNull()).select(
            "lang", "text", sample_key.alias("draw")
        )
        with_counts = Lookup(store(labelled.groupBy("lang").count()), "lang").attach(
            labelled, spread_by=["draw"]
        )
        candidates = with_counts.filter(
            is_sample_candidate(col("draw"), col("count"), max_per_language)
            & _has_letter()
        )
        start = (
            col("draw") % greatest(F.length("text") - excerpt_length + 1, lit(1)) + 1
        )
        excerpts = candidates.withColumn(
            "text", substring("text", start.cast("int"), excerpt_length)
        )
        ranked = excerpts.withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        sample = (
            ranked.filter(col("rank") <= max_per_language)
            .orderBy("rank", "lang")
            .limit(max_examples)
            .toArrow()
        )
        sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
        languages, counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
        return cls(
            languages.tolist(),
            _train_network(TextBatch.of(sample["text"]).lower(), counts, steps, seed),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` from 0 to 1, overwriting existing columns with those names.

        The full text is split into windows. The score is the language's mean probability across them, weighted by
        window length, with ties broken alphabetically. Texts that are null or have no letters get ``und`` with a
        score of 0, as do all texts if the training set was empty.
        """
        return annotate(
            docs,
            self._identify,
            "lang_pred string, score double",
            when(_has_letter(), col("text")),
        )

    def accepted(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Return the documents, unchanged, that score at least ``min_score`` for a known language."""
        predicted = self.predict(docs.select(struct("*").alias("row"), "text"))
        return predicted.filter(
            (col("score") > 0) & (col("score") >= min_score)
        ).select("row.*")

    def _identify(self, texts: TextBatch) -> pa.RecordBatch:
        # Column 0 is UNDETERMINED, which argmax selects only for texts with no scored windows.
        scores = np.zeros((len(texts.lengths), 1 + len(self.languages)))
        if self.languages:
            text_ids, start, length = arrays.split_sequences(
                texts.lengths, WINDOW_BYTES
            )
            windows = _ByteWindows(texts.lower().data).at(
                texts.offsets[text_ids] + start, texts.lengths[text_ids] - start
            )
            weights = length / texts.lengths[text_ids]
            np.add.at(
                scores[:, 1:],
                text_ids,
                self.network.probabilities(windows) * weights[:, None],
            )
        names = pa.array([UNDETERMINED, *self.languages])
        return pa.record_batch(
            {
                "lang_pred": names.take(scores.argmax(axis=1)),
                "score": scores.max(axis=1).clip(0, 1),
            }
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


class _ByteWindows:
    """Extracts windows from a byte array. Consecutive windows overlap enough to cover the widest filter."""

    def __init__(self, data: np.ndarray) -> None:
        self._places = np.arange(WINDOW_BYTES + MAX_FILTER_WIDTH - 1)
        self._all = sliding_window_view(
            np.pad(data, (0, len(self._places))), len(self._places)
        )

    def at(self, starts: np.ndarray, valid_lengths: np.ndarray) -> np.ndarray:
        """Return the windows at ``starts``, padded beyond their ``valid_lengths``."""
        return np.where(
            self._places < valid_lengths[:, None], self._all[starts], np.int16(PADDING)
        )


def _train_network(
    texts: TextBatch, class_counts: np.ndarray, steps: int, seed: int
) -> ByteCNN:
    """Train a network on texts sorted by class, where ``class_counts`` gives the number of texts per class."""
    rng = np.random.default_rng(seed)
    network = ByteCNN.untrained(len(class_counts), rng)
    optimizer = Adam(network)
    windows = _ByteWindows(texts.data)
    class_offsets = arrays.lengths_to_offsets(class_counts)
    for step in range(steps if len(class_counts) > 1 else 0):
        labels = rng.integers(len(class_counts), size=_TRAINING_WINDOWS)
        text_ids = class_offsets[labels] + rng.integers(class_counts[labels])
        start = rng.integers(texts.offsets[text_ids], texts.offsets[text_ids + 1])
        gradients = network.gradients(
            windows.at(start, texts.offsets[text_ids + 1] - start), labels
        )
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return network
