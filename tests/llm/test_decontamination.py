"""Test winnowing-based decontamination against brute-force n-gram matching."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import row_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower, generate_text
from tidehouse.llm import arrays, decontamination
from tidehouse.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    winnow,
)
from tidehouse.operators import skew

BENCHMARK_ITEMS = [(n, generate_text(-n, n)) for n in (2, 3, 9, 10, 11, 30, 100)]
BENCHMARK_ITEMS += [
    (100, generate_text(-100, 100)),
    (7, generate_text(-30, 15)),
    (8, "One!"),
    (None, "12, 34"),
    (4, None),
    (5, "?!"),
]
BENCHMARK_SCHEMA = "item_id bigint, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(rows, items):
    items = [(item_id, tuple(split(text))) for item_id, text in items if split(text)]
    windows = {
        (item_id, tokens[i : i + 10])
        for item_id, tokens in items
        for i in range(max(len(tokens) - 9, 1))
    }
    for doc_id, text in rows:
        tokens, matched_ids = tuple(split(text)), set()
        match_mask = bytearray(len(tokens))
        for item_id, window in windows:
            for start in range(len(tokens)):
                if tokens[start : start + len(window)] == window:
                    match_mask[start : start + len(window)] = b"\1" * len(window)
                    matched_ids |= {item_id} - {None}
        spans = tuple(
            (match.start(), len(match[0])) for match in re.finditer(b"\1+", match_mask)
        )
        yield doc_id, len(tokens), sum(match_mask), spans, tuple(
            sorted(matched_ids)
        ), any(match_mask)


def make_contaminated_rows():
    rng, rows = random.Random(0), list(EDGE_CASE_ROWS)
    for n in range(120):
        sources = [
            (text or "").split()[rng.randrange(2) :]
            for _, text in rng.choices(BENCHMARK_ITEMS, k=2)
        ]
        excerpts = [", ".join(source[: rng.randint(8, 25)]) for source in sources]
        rows.append(
            (n, f"{excerpts[0].title()} {generate_text(n, n % 3 * 10)}\n{excerpts[1]}")
        )
    return [*rows, (500, f"{generate_text(500, 20_000)} {BENCHMARK_ITEMS[5][1]}")]


def outcome(result_df):
    rows = result_df.collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.item_ids), row.contaminated)
        for row in rows
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_contamination_matches_brute_force(spark, monkeypatch, is_huge):
    if is_huge:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "_MAX_BITMAP_CELLS", 2)
    docs = documents(spark, make_contaminated_rows(), "row", "n_words", "item_id")
    result_df = find_contamination(
        docs, create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert outcome(result_df) == Counter(
        brute_force(make_contaminated_rows(), BENCHMARK_ITEMS)
    )


def test_windows_do_not_cross_document_boundaries(spark):
    tokens = BENCHMARK_ITEMS[3][1].split()
    docs = create_df(
        spark,
        [(1, " ".join(tokens[:5])), (2, " ".join(tokens[5:]))],
        "doc_id bigint, text string",
    ).coalesce(1)
    assert (
        find_contamination(docs, create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
        .filter("contaminated")
        .isEmpty()
    )


def test_winnowing_has_expected_fingerprint_density():
    fingerprints = winnow(arrays.mix64(np.arange(20_000)), 10)
    assert len(set(fingerprints)) / len(fingerprints) == pytest.approx(2 / 7, abs=0.01)


def test_removes_only_contaminated_rows(spark):
    rows = [(1, "one"), (1, "two"), (None, "one"), (None, "two"), (2, None), (2, None)]
    clean_df = remove_contaminated(
        documents(spark, rows, "text_hash"),
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert row_multiset(clean_df) == Counter(
        (*row, "clash") for row in rows if row[1] != "one"
    )


@pytest.mark.parametrize("rows, items", [([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert outcome(result_df) == Counter(brute_force(rows, items))
