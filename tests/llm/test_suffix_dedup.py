"""Tests for BWT merging and exact substring deduplication against brute-force reference implementations."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import row_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tidehouse.llm import bwt, plans, shards, suffix_dedup
from tidehouse.llm.suffix_dedup import remove_repeats


def brute_force(rows, length):
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in docs:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < rank:
                mask[start : start + length] = b"\1" * length
        spans = tuple(
            (match.start(), len(match[0])) for match in re.finditer(b"\1+", mask)
        )
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


def outcome(df):
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept_bytes))
        for r in df.collect()
    )


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40),
        min_size=1,
        max_size=4,
    ),
    depth=st.integers(1, 20),
)
def test_bwt_merge_matches_naive_suffix_order_and_lcp(texts, depth):
    suffixes, lcp = bwt.merge(
        [
            bwt.BurrowsWheelerTransform.of(np.array(text, np.uint8), depth)
            for text in texts
        ],
        depth,
    )
    prefixes = [
        (text * (depth + 1))[start : start + depth]
        for text in texts
        for start in range(len(text))
    ]
    ordered = [prefixes[suffix] for suffix in suffixes]
    assert sorted(suffixes) == list(range(len(prefixes))) and ordered == sorted(
        prefixes
    )
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])),
    ]


@pytest.mark.parametrize(
    "length, shard_bytes, fan_out",
    [(50, 2**20, 99), (50, 3000, 99), (50, 3000, 3), (7, 20_000, 99)],
)
def test_removes_substrings_seen_in_earlier_documents(
    spark, monkeypatch, length, shard_bytes, fan_out
):
    for module in (shards, suffix_dedup):
        monkeypatch.setattr(module, "FAN_OUT", fan_out)
    rng = random.Random(1)
    passages = [generate_text(-n, 5 * n) for n in range(1, 12)]
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {passages[3]}{rng.choice(passages)[rng.randrange(9) :]}",
        )
        for n in range(100, 200)
    ]
    rows += [(n, f"{passages[10]}|" * 3) for n in (7, 3, 3, 250)] + EDGE_CASE_ROWS
    deduped_df = remove_repeats(
        documents(spark, rows, "spans", "shard", "rows"),
        length,
        shard_bytes=shard_bytes,
    )
    assert deduped_df.columns == [
        "doc_id",
        "shard",
        "rows",
        "n_bytes",
        "spans",
        "kept_bytes",
    ]
    assert outcome(deduped_df) == Counter(brute_force(rows, length))


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = generate_text(5, 40, "abcdef")
    rows = [
        (1, text[:30]),
        (2, text[30:79]),
        (3, text[:100]),
        (4, f"#{text[:49]}#"),
        (5, f"#{text[20:70]}#"),
    ]
    spans = {
        row.doc_id: row.spans
        for row in remove_repeats(documents(spark, rows).coalesce(1)).collect()
    }
    assert spans == {1: [], 2: [], 3: [], 4: [], 5: [(1, 50)]}


def test_deduplicates_documents_larger_than_shard_size(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (2, long_text),
        (1, long_text[5000:90_000]),
        (3, "ab" * 50_000),
        (4, "ba" * 40_000),
    ]
    assert outcome(
        remove_repeats(documents(spark, rows), shard_bytes=50_000)
    ) == Counter(brute_force(rows, 50))


def test_whole_characters_extends_spans_to_utf8_boundaries(spark):
    docs_df = documents(spark, [(1, "Ĩ" + "x" * 50 + "é"), (2, "<è" + "x" * 50 + "è>")])
    assert (
        remove_repeats(docs_df).filter("doc_id = 2").first().kept_bytes == b"<\xc3\xa8>"
    )
    assert (
        remove_repeats(docs_df, whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept_bytes
        == b"<>"
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(spark, rows):
    assert outcome(remove_repeats(documents(spark, rows))) == Counter(
        brute_force(rows, 50)
    )


def test_report_matches_brute_force_on_generated_corpus(spark, corpus_dir):
    rows = (
        plans.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(plans.suffix_dedup(spark, corpus_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(rows, 50)
    )
