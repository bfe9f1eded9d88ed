"""Exact substring deduplication: remove text that already occurs in an earlier document.

A *window* is a substring of ``min_length`` bytes. Identical windows are found as intervals of a suffix array built
by merging Burrows-Wheeler transforms. A corpus-wide array would need a shuffle per refinement pass, so windows
are first partitioned by content into bounded *merge groups*, which co-locates identical windows:

1. A window's *anchor* is its minimizer: the lowest-hash substring of two thirds its length. An aggregation finds
   the anchors that occur in multiple documents. Windows with any other anchor cannot be duplicates.
2. Each remaining anchor gets a *routing key*. Adjacent windows with the same key are shuffled as one *passage*.
3. Each merge group transforms its passages in chunks, merges the transforms and reports the duplicate windows.
4. Those windows are removed from the documents in each source shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tidehouse.llm import arrays, bwt
from tidehouse.llm.blocks import pack, unpack
from tidehouse.llm.shards import (
    FAN_OUT,
    SHARD_BYTES,
    KeyAggregation,
    Columns,
    Shard,
    ShardedCorpus,
    message_schema,
    lookup_key_results,
)
from tidehouse.llm.tasks import map_groups, store, storing
from tidehouse.llm.text import CONTINUATION, TextBatch
from tidehouse.session import union_all

_RESULT = (
    "n_bytes long, spans array<struct<start: long, length: long>>, kept_bytes binary"
)
_PASSAGES = ("text", "place", "windows", "doc_id", "lane")
_REPEATS = ("repeat_place", "repeat_windows")
_ECHOES = ("echo_source", "echo_place", "echo_windows")

# Routing codes for an anchor. Codes from _FIRST_STRETCH up identify the text segment used as its routing key.
_UNSHARED, _BY_ANCHOR, _BY_WINDOW, _FIRST_STRETCH = range(4)
_STRETCH_BYTES = 1024
_HASHED_WINDOWS = 2**15
_PASSAGE_WINDOWS = 4096
_TRANSFORM_SYMBOLS = 2**15 - 1
# Each merge group is sub-partitioned by routing key into lanes, processed in batches that fit the CPU cache.
_LANE_BITS = 14
_MERGE_SYMBOLS = 2**17
_LAST_DOC_ID = np.iinfo(np.int64).max


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in a row with a smaller ``doc_id``.

    Returns every row, dropping ``text`` and adding ``n_bytes``, the maximal removed ``spans`` and ``kept_bytes``;
    these replace columns of the same names. Substrings are matched against the original input and never cross
    document boundaries. ``whole_characters`` widens the spans so that the remaining bytes stay valid UTF-8.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and a
    null ``doc_id`` sorts last. ``shard_bytes`` controls task size and does not affect the result.
    """
    if not 2 <= min_length <= bwt.MAX_SYMBOLS - _PASSAGE_WINDOWS:
        raise ValueError(f"cannot look for repeats of {min_length} bytes")
    added_fields = StructType.fromDDL(_RESULT)
    docs = docs.drop(*added_fields.names)
    corpus = ShardedCorpus(docs, store, shard_bytes)
    partitioner = _WindowPartitioner(min_length, corpus.text_bytes, shard_bytes)
    with storing(docs.sparkSession) as materialize:
        routes = materialize(corpus.take(partitioner.census()))
        messages = materialize(
            corpus.visit(
                routes,
                partitioner.send,
                message_schema(*_PASSAGES, *_REPEATS, *_ECHOES),
            )
        )
        passages = messages.filter(F.col("bucket").isNotNull()).select(
            "shard", "bucket", *_PASSAGES
        )
        resolved_dfs = [messages.filter(F.col("bucket").isNull()).drop(*_PASSAGES)]
        # A passage that occurs in every shard is sent once per shard. When there are too many shards, salt the
        # buckets and deduplicate within each salted group first to limit skew.
        n_salts = corpus.text_bytes // shard_bytes // FAN_OUT
        while n_salts > 1:
            salted = passages.withColumn(
                "crew",
                F.col("bucket") * n_salts + pmod(xxhash64("shard"), lit(n_salts)),
            )
            deduplicate = partial(_deduplicate_passages, min_length)
            deduped = materialize(
                map_groups(
                    salted, "crew", deduplicate, message_schema(*_PASSAGES, *_REPEATS)
                )
            )
            resolved_dfs.append(deduped.drop(*_PASSAGES))
            passages, n_salts = (
                deduped.drop(*_REPEATS).filter(F.length("text") > 0),
                n_salts // FAN_OUT,
            )
        matches = map_groups(
            passages,
            "bucket",
            partial(_find_repeats, min_length),
            message_schema(*_REPEATS),
        )
        repeats = store(union_all([matches, *resolved_dfs]))
    schema = StructType([*docs.drop("text").schema, *added_fields])
    return corpus.visit(
        repeats, partial(_remove_repeated_spans, min_length, whole_characters), schema
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to merge groups.

    A rare anchor is routed by one of the text segments it occurs in, so a copied passage stays contiguous.
    A frequent anchor is its own routing key. Windows of a very frequent anchor are routed by their own hashes.
    This limits each routing key to roughly one shard's worth of distinct text.
    """

    min_length: int
    corpus_bytes: int
    shard_bytes: int

    @property
    def _anchor_length(self) -> int:
        return self.min_length * 2 // 3

    @property
    def _key_bits(self) -> int:
        """The hash width for an anchor collision rate of about 0.1%. Collisions only cost extra work."""
        return min(self.corpus_bytes.bit_length() + 7, 62)

    def census(self) -> KeyAggregation:
        """Build the aggregation that assigns a routing code to each anchor."""
        reducers = {"documents": np.add, "weight": np.add, "stretch": np.minimum}
        density = 2 / (self.min_length - self._anchor_length + 2)
        return KeyAggregation(
            "route",
            self._anchor_facts,
            reducers,
            self._choose_route,
            density,
            self._key_bits,
        )

    def send(self, shard: Shard, notes: Columns) -> pa.Table:
        """Return a shard's distinct passages per merge group, plus a message to itself listing local duplicates."""
        texts = shard.texts
        starts, windows, routing_keys = self._routed_runs(texts, notes["route"])
        row_doc_ids = (
            shard.rows["doc_id"].cast(pa.int64()).fill_null(_LAST_DOC_ID).to_numpy()
        )
        doc_ids = row_doc_ids[np.searchsorted(texts.offsets, starts, "right") - 1]
        routing_keys = arrays.low_bits(arrays.mix64(routing_keys))
        passages = _Passages(
            self.min_length,
            texts.data,
            starts,
            starts,
            windows,
            doc_ids,
            routing_keys % 2**_LANE_BITS,
        )
        originals = passages.originals()
        is_original = originals == np.arange(len(starts))
        is_repeat = doc_ids > doc_ids[originals]
        # A copy that ties with its original on doc_id is removed only where the original is removed.
        is_tie = ~is_original & ~is_repeat
        resolved = (
            starts[is_repeat],
            windows[is_repeat],
            starts[originals[is_tie]],
            starts[is_tie],
            windows[is_tie],
        )
        local_message = {
            name: pack(col, [0, len(col)])
            for name, col in zip(_REPEATS + _ECHOES, resolved, strict=True)
        }

        group_ids = (routing_keys >> _LANE_BITS) % (
            1 + self.corpus_bytes // (2 * self.shard_bytes)
        )
        send_indices = np.flatnonzero(is_original)[np.argsort(group_ids[is_original])]
        block_offsets = arrays.run_offsets(group_ids[send_indices])
        packed = {
            "bucket": group_ids[send_indices[block_offsets[:-1]]]
        } | passages.packed(send_indices, block_offsets)
        messages = pa.concat_tables(
            [pa.table(packed), pa.table(local_message)], promote_options="default"
        )
        return messages.add_column(
            0, "shard", pa.array(np.full(len(messages), shard.number))
        )

    def _anchor_runs(
        self, texts: TextBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each run of windows with the same anchor."""
        anchors = np.empty(max(len(texts.data) - self.min_length + 1, 0), np.int64)
        for start in range(0, len(anchors), _HASHED_WINDOWS):
            data = texts.data[start : start + _HASHED_WINDOWS + self.min_length - 1]
            hashes = arrays.window_hashes(data, self._anchor_length)
            min_hashes = arrays.window_minima(
                hashes, self.min_length - self._anchor_length + 1
            )
            anchors[start : start + _HASHED_WINDOWS] = arrays.low_bits(
                min_hashes, self._key_bits
            )
        tail_lengths = np.minimum(texts.lengths, self.min_length - 1)
        cross_doc_starts = arrays.concat_ranges(
            texts.offsets[1:] - tail_lengths, tail_lengths
        )
        anchors[cross_doc_starts[cross_doc_starts < len(anchors)]] = -1
        runs = arrays.run_offsets(anchors)
        is_valid = anchors[runs[:-1]] >= 0
        return (
            runs[:-1][is_valid],
            np.diff(runs)[is_valid],
            anchors[runs[:-1][is_valid]],
        )

    def _anchor_facts(self, shard: Shard) -> Columns:
        texts = shard.texts
        starts, windows, anchors = self._anchor_runs(texts)
        order = arrays.argsort_hashes(anchors)
        doc_indices = np.searchsorted(texts.offsets, starts, "right")
        first_in_document = np.zeros(len(anchors), np.int64)
        first_in_document[
            order[arrays.run_offsets(anchors[order], doc_indices[order])[:-1]]
        ] = 1
        segment_hashes = arrays.mix64(
            arrays.mix64(np.array([shard.number])).view(np.int64)
            + starts // _STRETCH_BYTES
        )
        return {
            "key": anchors,
            "documents": first_in_document,
            "weight": windows + self.min_length - 1,
            "stretch": arrays.low_bits(segment_hashes)
            % (1 + self.corpus_bytes // _STRETCH_BYTES),
        }

    def _choose_route(
        self, documents: np.ndarray, weight: np.ndarray, stretch: np.ndarray
    ) -> np.ndarray:
        conditions = [
            documents < 2,
            weight > self.shard_bytes,
            weight > self.shard_bytes // 64,
        ]
        return np.select(
            conditions, [_UNSHARED, _BY_WINDOW, _BY_ANCHOR], _FIRST_STRETCH + stretch
        )

    def _routed_runs(
        self, texts: TextBatch, anchor_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and routing key of each run of windows with the same key."""
        starts, windows, anchors = self._anchor_runs(texts)
        codes = lookup_key_results(anchor_codes, anchors)
        shared = codes != _UNSHARED
        keys = np.full(len(texts.data), -1)
        run_keys = np.where(codes == _BY_ANCHOR, anchors, codes)
        keys[arrays.concat_ranges(starts[shared], windows[shared])] = np.repeat(
            run_keys[shared], windows[shared]
        )
        hot_positions = arrays.concat_ranges(
            starts[codes == _BY_WINDOW], windows[codes == _BY_WINDOW]
        )
        if len(hot_positions):
            keys[hot_positions] = arrays.low_bits(
                arrays.window_hashes(texts.data, self.min_length)[hot_positions]
            )
        runs = arrays.run_offsets(keys)
        run_index, offset, length = arrays.split_sequences(
            np.diff(runs) * (keys[runs[:-1]] >= 0), _PASSAGE_WINDOWS
        )
        return runs[run_index] + offset, length, keys[runs[run_index]]


@dataclass(frozen=True)
class _Passages:
    """Runs of windows. ``start`` is each run's offset in ``data``, and ``place`` is its offset in the source shard."""

    min_length: int
    data: np.ndarray
    start: np.ndarray
    place: np.ndarray
    windows: np.ndarray
    doc_id: np.ndarray
    lane: np.ndarray

    @classmethod
    def received(cls, min_length: int, group: pa.Table) -> tuple[_Passages, np.ndarray]:
        """Deserialize a group's messages, returning the passages and each message's offset into them."""
        (positions, offsets), (windows, _), (doc_ids, _), (lanes, _) = (
            unpack(group[name]) for name in _PASSAGES[1:]
        )
        starts = arrays.lengths_to_offsets(windows + min_length - 1)[:-1]
        return (
            cls(
                min_length,
                TextBatch.of(group["text"]).data,
                starts,
                positions,
                windows,
                doc_ids,
                lanes,
            ),
            offsets,
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each passage in bytes."""
        return self.windows + self.min_length - 1

    def texts(self, indices: np.ndarray) -> TextBatch:
        """Return the bytes of the passages at ``indices``."""
        starts = self.start[indices]
        lengths = self.lengths[indices]
        offsets = arrays.lengths_to_offsets(lengths)
        # Overlapping passages can total many times the shard size, so gather them in chunks.
        chunks = arrays.bounded_slices(offsets, _MERGE_SYMBOLS)
        gathered = (
            self.data[arrays.concat_ranges(starts[chunk], lengths[chunk])]
            for chunk in chunks
        )
        return TextBatch(np.concatenate([self.data[:0], *gathered]), offsets)

    def packed(
        self, indices: np.ndarray, block_offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        """Serialize the passages at ``indices`` into message columns, with one row per block."""
        texts = self.texts(indices)
        int_columns = {
            name: pack(getattr(self, name)[indices], block_offsets)
            for name in _PASSAGES[1:]
        }
        return {
            "text": TextBatch(texts.data, texts.offsets[block_offsets]).to_arrow()
        } | int_columns

    def originals(self) -> np.ndarray:
        """For each passage, return the index of the identical passage with the smallest ``doc_id``."""
        text, seen = self.data.tobytes(), {}
        order = np.argsort(self.doc_id, kind="stable")
        spans = zip(
            order.data,
            self.start[order].data,
            (self.start + self.lengths)[order].data,
            strict=True,
        )
        indices = np.empty_like(order)
        indices[order] = np.fromiter(
            (seen.setdefault(text[a:b], index) for index, a, b in spans),
            np.int64,
            len(order),
        )
        return indices


def _deduplicate_passages(min_length: int, group: pa.Table) -> pa.Table:
    """Report passages identical to one with a smaller ``doc_id`` as repeats, and forward the rest."""
    passages, offsets = _Passages.received(min_length, group)
    is_duplicate = passages.doc_id > passages.doc_id[passages.originals()]
    duplicates = np.flatnonzero(is_duplicate)
    remaining = np.flatnonzero(~is_duplicate)
    repeats = _build_repeat_messages(
        group,
        passages.place[duplicates],
        passages.windows[duplicates],
        np.searchsorted(duplicates, offsets),
    )
    return pa.table(
        repeats | passages.packed(remaining, np.searchsorted(remaining, offsets))
    )


def _find_repeats(min_length: int, group: pa.Table) -> pa.Table:
    """Return messages listing each source shard's windows that also occur under a smaller ``doc_id``."""
    passages, block_offsets = _Passages.received(min_length, group)
    windows = passages.windows
    window_offsets = arrays.lengths_to_offsets(passages.windows)
    originals = passages.originals()
    distinct_indices = np.unique(originals)

    min_ids = np.empty(window_offsets[-1], np.int64)
    lanes = passages.lane[distinct_indices]
    lane_sizes = np.bincount(lanes, passages.lengths[distinct_indices]).astype(np.int64)
    for lane_range in arrays.bounded_slices(
        arrays.lengths_to_offsets(lane_sizes), _MERGE_SYMBOLS
    ):
        batch = distinct_indices[
            (lane_range.start <= lanes) & (lanes < lane_range.stop)
        ]
        if len(batch):
            batch_min_ids = _min_doc_id_per_window(
                passages.texts(batch), passages.doc_id[batch], min_length
            )
            min_ids[arrays.concat_ranges(window_offsets[batch], windows[batch])] = (
                batch_min_ids
            )

    is_repeat = min_ids[
        arrays.concat_ranges(window_offsets[originals], windows)
    ] < np.repeat(passages.doc_id, windows)
    run_start, run_length = arrays.find_true_runs(is_repeat, window_offsets)
    passage_index = np.searchsorted(window_offsets, run_start, "right") - 1
    positions = (
        passages.place[passage_index] + run_start - window_offsets[passage_index]
    )
    return pa.table(
        _build_repeat_messages(
            group, positions, run_length, np.searchsorted(passage_index, block_offsets)
        )
    )


def _build_repeat_messages(
    group: pa.Table, positions: np.ndarray, windows: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    header = {"shard": group["shard"], "bucket": group["bucket"]}
    return header | {
        "repeat_place": pack(positions, offsets),
        "repeat_windows": pack(windows, offsets),
    }


def _min_doc_id_per_window(
    passages: TextBatch, doc_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """For each window of the passages, return the minimum ``doc_id`` in its interval of the merged suffix array."""
    slices = arrays.bounded_slices(passages.offsets, _TRANSFORM_SYMBOLS)
    chunks = (
        passages.data[passages.offsets[bounds.start] : passages.offsets[bounds.stop]]
        for bounds in slices
    )
    suffixes, lcp = bwt.merge(
        [bwt.BurrowsWheelerTransform.of(chunk, min_length) for chunk in chunks],
        min_length,
    )
    interval_starts = np.flatnonzero(lcp < min_length)

    # A suffix whose window overruns its passage may fall into an interval; the sentinel excludes it from the minimum.
    starts = arrays.window_starts(passages.offsets, min_length)
    doc_id_by_position = np.full(len(suffixes), _LAST_DOC_ID)
    doc_id_by_position[starts] = np.repeat(doc_ids, passages.lengths - min_length + 1)
    min_ids = np.minimum.reduceat(doc_id_by_position[suffixes], interval_starts)
    doc_id_by_position[suffixes] = np.repeat(
        min_ids, np.diff(interval_starts, append=len(suffixes))
    )
    return doc_id_by_position[starts]


def _remove_repeated_spans(
    min_length: int, whole_characters: bool, shard: Shard, notes: Columns
) -> pa.Table:
    texts = shard.texts
    num_bytes = len(texts.data)
    is_repeat = arrays.coverage_mask(
        notes["repeat_place"], notes["repeat_windows"], num_bytes
    )
    source_positions = arrays.concat_ranges(notes["echo_source"], notes["echo_windows"])
    is_repeat[arrays.concat_ranges(notes["echo_place"], notes["echo_windows"])] = (
        is_repeat[source_positions]
    )
    repeat_starts, windows = arrays.find_true_runs(is_repeat, texts.offsets)
    is_removed = arrays.coverage_mask(
        repeat_starts, windows + min_length - 1, num_bytes
    )
    if whole_characters:
        is_char_start = np.append(~CONTINUATION[texts.data], True)
        is_char_start[texts.offsets] = True
        char_indices = np.cumsum(is_char_start[:-1], dtype=np.int32)
        is_char_removed = np.zeros(num_bytes + 1, bool)
        is_char_removed[char_indices[is_removed]] = True
        is_removed = is_char_removed[char_indices]

    start, length = arrays.find_true_runs(is_removed, texts.offsets)
    span_offsets = np.searchsorted(start, texts.offsets)
    spans = pa.record_batch(
        {
            "start": start - texts.offsets[arrays.sequence_indices(span_offsets)],
            "length": length,
        }
    )
    deduped_texts = TextBatch(
        texts.data[~is_removed],
        texts.offsets - arrays.lengths_to_offsets(length)[span_offsets],
    )
    return (
        pa.table(shard.rows.drop_columns("text"))
        .append_column("n_bytes", pa.array(texts.lengths))
        .append_column(
            "spans", pa.ListArray.from_arrays(span_offsets, spans.to_struct_array())
        )
        .append_column("kept_bytes", deduped_texts.to_arrow())
    )
