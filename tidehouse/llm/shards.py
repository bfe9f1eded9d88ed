"""Corpus-wide aggregates per word, n-gram or substring, joined back to the documents that contain it.

Exploding a corpus into one row per token, counting and joining back shuffles many times its size. Instead,
documents are materialized once as *shards* of bounded size. A shard sends only its distinct keys, sorted and
delta-encoded, to range-partitioned *buckets*. A bucket returns results in request order, so responses
need neither keys nor positions.

No shard or bucket sends to more than ``FAN_OUT`` others. A corpus that needs more buckets uses additional
shuffle *stages*, each of which partially aggregates its input and narrows the key ranges. At any scale, keys are
thus shuffled in large blocks, and even the hottest key reaches a bucket only about ``FAN_OUT`` times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tidehouse.llm.arrays import group_hashes, mix64, lengths_to_offsets, run_offsets
from tidehouse.llm.blocks import pack, unpack
from tidehouse.llm.tasks import (
    Batches,
    map_cogroups,
    map_groups,
    map_partitions,
    text_slices,
)
from tidehouse.llm.text import TextBatch
from tidehouse.session import Materializer

Columns = dict[str, np.ndarray]

SHARD_BYTES = 2 * 2**20
FAN_OUT = 4096

_TOTALS = ("nonzero_answers", "sum_of_answers")


@dataclass(frozen=True)
class Shard:
    """A batch of complete documents, deserialized for use in a task."""

    number: int
    rows: pa.RecordBatch

    @property
    def texts(self) -> TextBatch:
        """The ``text`` column as a batch of raw bytes."""
        return TextBatch.of(self.rows["text"])


@dataclass(frozen=True)
class ShuffleStage:
    """A stage that splits a key range into ``parts`` subranges of size ``width``, with ``lanes`` buckets each."""

    parts: int
    width: int
    lanes: int

    @classmethod
    def series(cls, num_buckets: int, key_bits: int) -> list[ShuffleStage]:
        """Plan the fewest stages that end in at least ``num_buckets`` buckets with disjoint key ranges."""
        num_stages = math.ceil(math.log(num_buckets, FAN_OUT))
        num_parts = math.ceil(num_buckets ** (1 / num_stages))
        width = 2**key_bits
        stages = []
        for remaining in reversed(range(num_stages)):
            width = width // num_parts + 1
            stages.append(cls(num_parts, width, num_parts**remaining))
        return stages


@dataclass(frozen=True)
class KeyAggregation:
    """A per-key aggregation over a corpus.

    ``facts`` maps a shard to records: a uniformly distributed ``key`` of ``key_bits`` bits, plus one integer for
    each entry of ``merge``, which maps column names to reduce functions. ``answer`` takes the aggregated
    values as keyword arguments and returns one integer per key. ``keys_per_byte`` of text sizes the buckets.
    """

    name: str
    facts: Callable[[Shard], Columns]
    merge: Mapping[str, np.ufunc]
    answer: Callable[..., np.ndarray]
    keys_per_byte: float
    key_bits: int = 63

    def ask(self, stage: ShuffleStage, shard: Shard) -> pa.Table:
        """Pre-aggregate a shard's records and return one request row per destination bucket."""
        lane = int(mix64(np.array([shard.number]))[0])
        return self._send(
            self.facts(shard), stage, shard.number, key_range=0, lane=lane
        )

    def relay(
        self, stage: ShuffleStage, next_stage: ShuffleStage, requests: pa.Table
    ) -> pa.Table:
        """Partially aggregate a bucket's requests and repartition them for the next stage."""
        bucket = requests["bucket"][0].as_py()
        return self._send(
            self._received(requests)[0],
            next_stage,
            bucket,
            *divmod(bucket, stage.lanes),
        )

    def reply(self, requests: pa.Table) -> pa.Table:
        """Compute a final-stage bucket's results and return one response row per request row."""
        records, offsets = self._received(requests)
        _, aggregates, inverse = self._combine(records)
        results = self.answer(**aggregates)
        return self._replies(
            requests,
            pack(results[inverse], offsets),
            np.count_nonzero(results),
            results.sum(),
        )

    def hand_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        """Map the next stage's responses back to an intermediate bucket's requests, in the format of ``reply``."""
        records, offsets = self._received(requests)
        results = lookup_key_results(
            unpack(responses.sort_by("bucket")[self.name])[0], records["key"]
        )
        return self._replies(
            requests,
            pack(results, offsets),
            *(responses[name].to_numpy().sum() for name in _TOTALS),
        )

    def _combine(self, records: Columns) -> tuple[np.ndarray, Columns, np.ndarray]:
        """Return the sorted distinct keys, their aggregated values, and each record's index into those keys."""
        order, offsets, inverse = group_hashes(records["key"])
        aggregates = {
            name: ufunc.reduceat(records[name][order], offsets[:-1])
            for name, ufunc in self.merge.items()
        }
        return records["key"][order[offsets[:-1]]], aggregates, inverse

    def _send(
        self,
        records: Columns,
        stage: ShuffleStage,
        sender_id: int,
        key_range: int,
        lane: int,
    ) -> pa.Table:
        keys, aggregates, _ = self._combine(records)
        subranges, keys = np.divmod(keys, stage.width)
        offsets = run_offsets(subranges)
        deltas = np.diff(keys, prepend=0)
        deltas[offsets[:-1]] = keys[offsets[:-1]]
        buckets = (
            key_range * stage.parts + subranges[offsets[:-1]]
        ) * stage.lanes + lane % stage.lanes
        packed = {
            name: pack(column, offsets)
            for name, column in {"key": deltas, **aggregates}.items()
        }
        return pa.table(
            {"shard": np.full(len(buckets), sender_id), "bucket": buckets} | packed
        )

    def _received(self, requests: pa.Table) -> tuple[Columns, np.ndarray]:
        deltas, offsets = unpack(requests["key"])
        prefix_sums = lengths_to_offsets(deltas)
        keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
        return {"key": keys} | {
            name: unpack(requests[name])[0] for name in self.merge
        }, offsets

    def _replies(self, requests: pa.Table, results: pa.Array, *totals: int) -> pa.Table:
        is_first = np.arange(len(requests)) == 0
        total_columns = {
            name: is_first * total for name, total in zip(_TOTALS, totals, strict=True)
        }
        return pa.table(
            {
                "shard": requests["shard"],
                "bucket": requests["bucket"],
                self.name: results,
            }
            | total_columns
        )


def lookup_key_results(results: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the result for each of ``keys``, given one result per distinct key in ascending key order."""
    return results[group_hashes(keys)[2]]


class ShardedCorpus:
    """Documents materialized as shards of at most ``shard_bytes`` of text; a longer text gets its own shard.

    ``prepare`` transforms a shard's rows before they are stored, to avoid repeating that work on every pass.
    """

    def __init__(
        self,
        docs: DataFrame,
        materialize: Materializer,
        shard_bytes: int = SHARD_BYTES,
        prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda rows: rows,
    ) -> None:
        def serialize_shards(batches: Batches) -> Batches:
            for rows in text_slices(batches, shard_bytes):
                text_bytes = len(TextBatch.of(rows["text"]).data)
                yield pa.record_batch(
                    {"rows": [_serialize(prepare(rows))], "text_bytes": [text_bytes]}
                )

        serialized_df = map_partitions(
            docs, serialize_shards, "rows binary, text_bytes long"
        )
        shards_df = materialize(
            serialized_df.withColumn("shard", monotonically_increasing_id())
        )
        self.text_bytes: int = shards_df.agg(F.sum("text_bytes")).first()[0] or 0
        self.shard_bytes = shard_bytes
        self._stored = shards_df.select("shard", "rows")

    def take(self, agg: KeyAggregation) -> DataFrame:
        """Run an aggregation and return *messages* for ``visit``, with the results in the column ``agg.name``.

        Summing the ``nonzero_answers`` and ``sum_of_answers`` columns gives those totals over all distinct keys.
        """
        # Target about one key per bucket for every two bytes of a shard, so buckets and shards use similar memory.
        num_buckets = 2 + int(
            self.text_bytes * agg.keys_per_byte / (self.shard_bytes / 2)
        )
        stages = ShuffleStage.series(num_buckets, agg.key_bits)
        request_schema = message_schema("key", *agg.merge)
        response_schema = ", ".join(
            [message_schema(agg.name), *(f"{name} long" for name in _TOTALS)]
        )

        def build_requests(batches: Batches) -> Batches:
            for batch in batches:
                for shard_id, rows in zip(batch["shard"], batch["rows"], strict=True):
                    yield from agg.ask(
                        stages[0], _deserialize_shard(shard_id, rows)
                    ).to_batches()

        def run_stages(
            requests: DataFrame, stage: ShuffleStage, *rest: ShuffleStage
        ) -> DataFrame:
            if not rest:
                return map_groups(requests, "bucket", agg.reply, response_schema)
            relayed = map_groups(
                requests, "bucket", partial(agg.relay, stage, rest[0]), request_schema
            )
            return map_cogroups(
                requests,
                "bucket",
                run_stages(relayed, *rest),
                "shard",
                agg.hand_back,
                response_schema,
            )

        return run_stages(
            map_partitions(self._stored, build_requests, request_schema), *stages
        )

    def visit(
        self,
        messages: DataFrame,
        func: Callable[[Shard, Columns], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each shard and the messages addressed to it.

        Messages have a destination ``shard``, a source ``bucket`` and binary columns of packed integers.
        ``func`` receives each binary column unpacked, in bucket order.
        """
        names = [name for name, dtype in messages.dtypes if dtype == "binary"]

        def apply(shard_table: pa.Table, shard_messages: pa.Table) -> pa.Table:
            shard_messages = shard_messages.sort_by("bucket")
            shard = _deserialize_shard(shard_table["shard"][0], shard_table["rows"][0])
            return func(
                shard, {name: unpack(shard_messages[name])[0] for name in names}
            )

        return map_cogroups(
            self._stored,
            "shard",
            messages.select("shard", "bucket", *names),
            "shard",
            apply,
            schema,
        )


def message_schema(*names: str) -> str:
    """Return the DDL schema for messages between shards and buckets, with one packed-integer column per name."""
    return ", ".join(
        ["shard long", "bucket long", *(f"{name} binary" for name in names)]
    )


def _serialize(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_shard(number: pa.Int64Scalar, rows: pa.BinaryScalar) -> Shard:
    stream = pa.ipc.open_stream(
        rows.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return Shard(number.as_py(), stream.read_next_batch())
