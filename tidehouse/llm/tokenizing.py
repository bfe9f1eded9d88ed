"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

from __future__ import annotations

import json
import os
import string
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tidehouse.llm import arrays
from tidehouse.llm.tasks import Batches, map_partitions, text_slices, worker_state
from tidehouse.llm.text import TextBatch, byte_class

# Pre-tokenizing with this pattern drops whitespace and always separates a letter from trailing punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers whose output for a word is independent of the surrounding words.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_CLOSING_MARKS = ".,;:!?"
_IS_LETTER = byte_class(string.ascii_letters)
_IS_CLOSING_MARK = byte_class(_CLOSING_MARKS)

_SLICE_BYTES = 2 * 2**20
_ENCODE_BYTES = 2**13
_REMEMBERED_BYTES = 24 * 2**20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of ``max_tokens``; the last may be shorter.

    Each output row has ``doc_id``, the ``piece`` index, the ``start`` token offset in the document, ``length``, and
    the token ``ids`` as little-endian unsigned 32-bit integers. The tokenizer file is read only on the driver.

    Null or empty text yields only the EOS token. Duplicate rows each produce pieces. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = _get_worker_encoder(tokenizer_json)
        for batch in text_slices(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(TextBatch.of(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_indices, starts, lengths = arrays.split_sequences(
                np.diff(offsets) + 1, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": (starts // max_tokens).astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": TextBatch(
                        ids.view(np.uint8),
                        ids.itemsize * arrays.lengths_to_offsets(lengths),
                    ).to_arrow(),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return map_partitions(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Encodes text as token ids without adding special tokens.

    If the tokenizer config shows that words are encoded independently, each distinct word is encoded once
    and cached, which is several times faster. Otherwise, full texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(tokenizer_json))
        self._words: list[pa.Array] = []
        # These arrays grow in place to avoid holding a second copy of the cached token ids.
        self._ids = array("I")
        self._offsets = array("i", [0])

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        if not self._by_word:
            encoded = self._encode_each(texts.to_arrow())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        punctuation_offsets = np.flatnonzero(_IS_CLOSING_MARK[texts.data])
        words = texts.split(
            cuts=punctuation_offsets[_IS_LETTER[texts.data[punctuation_offsets - 1]]]
        )
        encoded = self._look_up(words.vocabulary).take(words.ids)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Keep the hash table small by building it from this batch's words and probing with the larger cache.
        cached_words = pa.chunked_array(self._words, pa.binary())
        matches = pc.index_in(cached_words, value_set=words).combine_chunks()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        new_encodings = self._encode_each(new_words)
        cached_id_count = len(self._ids)
        self._offsets.frombytes(
            (new_encodings.offsets.to_numpy()[1:] + cached_id_count).tobytes()
        )
        self._ids.frombytes(new_encodings.values.to_numpy().tobytes())
        result = pa.ListArray.from_arrays(
            np.asarray(self._offsets), np.asarray(self._ids)
        ).take(cache_indices)
        if (
            len(new_words)
            and cached_words.nbytes + self._ids.itemsize * cached_id_count
            < _REMEMBERED_BYTES
        ):
            self._words.append(new_words)
        else:
            del self._ids[cached_id_count:], self._offsets[len(cached_words) + 1 :]
        return result

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for row_slice in arrays.bounded_slices(
            TextBatch.of(texts).offsets, _ENCODE_BYTES
        ):
            strings = (
                texts[row_slice]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            offsets = arrays.lengths_to_offsets(
                np.fromiter(map(len, encodings), np.int64)
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings),
                np.uint32,
                offsets[-1],
            )
            chunks.append(pa.ListArray.from_arrays(offsets, ids))
        return pa.chunked_array(chunks, pa.list_(pa.uint32())).combine_chunks()


def _get_worker_encoder(tokenizer_json: str) -> Encoder:
    """Return the worker's encoder, shared to reuse cached words and because a tokenizer's own cache is never freed."""
    state = worker_state()
    if "encoder" not in state:
        # Spark already runs one task per core, and each extra thread would build its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state["encoder"] = Encoder(tokenizer_json)
    return state["encoder"]


def _encodes_words_independently(tokenizer_config: dict) -> bool:
    def get_steps(component: str, steps_key: str) -> list[dict]:
        step = tokenizer_config.get(component)
        return step.get(steps_key, [step]) if step else []

    added_token_chars = "".join(
        token["content"] for token in tokenizer_config.get("added_tokens", [])
    )
    return (
        get_steps("pre_tokenizer", "pretokenizers")[:1] == [_WORD_SPLIT]
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and set(added_token_chars).isdisjoint(string.whitespace + _CLOSING_MARKS)
    )
