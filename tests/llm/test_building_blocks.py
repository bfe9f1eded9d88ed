"""Test array helpers and sharded key aggregation against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, words
from tidehouse.llm import arrays
from tidehouse.llm.blocks import pack, unpack
from tidehouse.llm.shards import KeyAggregation, ShardedCorpus, lookup_key_results
from tidehouse.llm.tasks import store, storing
from tidehouse.llm.text import TextBatch
from tidehouse.warehouse.folders import Folder


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_pack_unpack_round_trip(blocks):
    values = np.array([value for block in blocks for value in block], np.int64)
    offsets = arrays.lengths_to_offsets(np.array([len(block) for block in blocks], int))
    assert [array.tolist() for array in unpack(pack(values, offsets))] == [
        values.tolist(),
        offsets.tolist(),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_sliding_windows_have_correct_minima_and_collision_free_hashes(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert arrays.window_minima(np.array(values, int), width).tolist() == [
        min(window) for window in windows
    ]
    hashes = arrays.window_hashes(np.array(values, int), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\x0b\x00")))
def test_splits_words_on_whitespace(texts):
    tokenized = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]).split()
    decoded_words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    assert decoded_words == [word for text in texts for word in words(text)]
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(2**63 - 4, 2**63 - 1)))
def test_argsort_is_stable_when_hashes_differ_only_in_low_bits(values):
    order = arrays.argsort_hashes(np.array(values, np.int64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


def word_count_aggregation():
    def emit_word_counts(shard):
        keys = arrays.low_bits(shard.texts.split().hashes)
        return {"key": keys, "count": np.ones_like(keys)}

    return KeyAggregation(
        "count", emit_word_counts, {"count": np.add}, lambda count: count, 0.2
    )


def test_aggregation_is_correct_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr("tidehouse.llm.shards.FAN_OUT", 3)
    rows = [(n, "hot " * 100 + generate_text(n, 200)) for n in range(200)]
    aggregation = word_count_aggregation()
    shards = ShardedCorpus(documents(spark, rows), store, shard_bytes=10_000)
    counts_df = store(shards.take(aggregation))
    assert counts_df.groupBy("shard").count().filter("count > 3").isEmpty()

    def lookup_counts(shard, results):
        tokenized = shard.texts.split()
        counts = lookup_key_results(results["count"], aggregation.facts(shard)["key"])
        return pa.table(
            {
                "word": tokenized.vocabulary.take(tokenized.ids).cast(pa.string()),
                "count": counts,
            }
        )

    expected = Counter(word for _, text in rows for word in words(text))
    assert set(
        shards.visit(counts_df, lookup_counts, "word string, count long").collect()
    ) == set(expected.items())
    assert counts_df.groupBy().sum("nonzero_answers", "sum_of_answers").first() == (
        len(expected),
        expected.total(),
    )


def test_hot_key_does_not_skew_aggregation_buckets(spark):
    rows = [(n, "hot " * 100 + generate_text(n, 200)) for n in range(200)]
    results = (
        ShardedCorpus(documents(spark, rows), store, shard_bytes=20_000)
        .take(word_count_aggregation())
        .collect()
    )
    assert sum(row.sum_of_answers for row in results) == 200 * 300
    assert sum(row.nonzero_answers for row in results) == len(
        {word for _, text in rows for word in words(text)}
    )
    bucket_sizes = sum(
        (Counter({row.bucket: len(row["count"])}) for row in results), Counter()
    )
    assert len(bucket_sizes) > 5 and max(bucket_sizes.values()) < 1.5 * min(
        bucket_sizes.values()
    )


def test_intermediate_results_are_cleaned_up_on_exit(spark):
    with storing(spark) as materialize:
        file = Folder(spark, materialize(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()
