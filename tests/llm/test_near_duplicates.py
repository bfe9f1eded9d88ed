"""Test SuperMinHash signatures against the published algorithm, and groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import row_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower, generate_text, words
from tidehouse.llm import arrays
from tidehouse.llm.components import connected_components
from tidehouse.llm.near_duplicates import NearDuplicateDetector
from tidehouse.llm.super_minhash import ShingleSets, compute_signatures
from tidehouse.llm.tasks import store


def find_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(rows):
    texts = [words(lower(text)) for _, text in rows]
    shingles = [
        {
            tuple(text[start : start + 5])
            for start in range(max(len(text) - 4, 1))
            if text
        }
        for text in texts
    ]
    pairs = combinations(enumerate(shingles), 2)
    components = find_components(
        range(len(rows)),
        [(i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)],
    )
    for index, (doc_id, _) in enumerate(rows):
        min_doc_id = min(
            (
                rows[member][0]
                for member in components[index]
                if rows[member][0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles[index]), min_doc_id, doc_id == min_doc_id


def apply_random_edits(text, num_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_early_termination_matches_full_permutation_signatures():
    shingle_sets = ShingleSets(np.arange(1000, 1204), np.array([0, 1, 4, 204]))
    num_slots = 16
    for keys, signature in zip(
        shingle_sets.each(), compute_signatures(shingle_sets, num_slots), strict=True
    ):
        expected = [2**62] * num_slots
        for key in keys.tolist():
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                hash_value = int(
                    arrays.mix64(
                        np.array(
                            [(key + rank * arrays.GOLDEN_GAMMA) % 2**64], np.uint64
                        )
                    )[0]
                )
                swap_index = rank + ((hash_value >> 48) * (num_slots - rank) >> 16)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank * 2**48 + hash_value % 2**48
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    keys = np.random.default_rng(0).integers(2**62, size=(1000, 40))
    offsets = np.arange(1001) * 30
    left, right = (
        compute_signatures(ShingleSets(subset.ravel(), offsets), 128)
        for subset in (keys[:, :30], keys[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_finds_connected_components_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[200:]),
    ]
    edges += [(n, n + 1) for n in range(1000, 1100)]
    components_df = connected_components(
        create_df(spark, edges, "left bigint, right bigint"), store, links_per_task=40
    )
    expected = find_components({node for edge in edges for node in edge}, edges)
    assert row_multiset(components_df) == Counter(
        (node, min(component)) for node, component in expected.items()
    )


def test_groups_match_all_pairs_comparison(spark):
    chain_words = generate_text(1, 400).split()
    template = generate_text(2, 100)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        apply_random_edits(generate_text(3 + n % 4, 120), n % 7, n) for n in range(150)
    ]
    texts += [f"{template} {generate_text(1000 + n, 8 + n)}" for n in range(60)]
    texts += [generate_text(9, length) for length in (4, 5, 7, 8, 79, 104, 138)]
    rows = [
        *zip(random.Random(0).sample(range(800), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    groups_df = NearDuplicateDetector().groups(
        documents(spark, rows, "node", "size", "kept", "key")
    )
    assert row_multiset(groups_df) == Counter(brute_force(rows))


def test_finds_duplicate_pairs_not_involving_bucket_representatives(spark):
    template = generate_text(1, 300)
    rows = [
        (n, f"{template} {generate_text(100 + n // 2, 70)} end{n}") for n in range(120)
    ]
    groups_df = NearDuplicateDetector(bands=3, band_slots=1).groups(
        documents(spark, rows)
    )
    assert row_multiset(groups_df.select("doc_id", "component_id")) == Counter(
        (n, n - n % 2) for n in range(120)
    )


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    base_text = generate_text(1, 150)
    template = generate_text(2, 100)
    pair_counts = []
    verify = NearDuplicateDetector._confirmed
    rows = [(n, apply_random_edits(base_text, n % 6, n)) for n in range(1000)] + [
        (n, base_text) for n in range(1000, 2000)
    ]
    rows += [(n, f"{template} {generate_text(n, 25)}") for n in range(2000, 3000)]

    def count_and_verify(self, candidates, texts):
        pair_counts.append(candidates.distinct().count())
        return verify(self, candidates, texts)

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", count_and_verify)
    groups_df = NearDuplicateDetector().groups(documents(spark, rows))
    assert (
        groups_df.filter("component_id = 0").count() > 1600
        and groups_df.filter("doc_id >= 2000 AND kept").count() == 1000
    )
    assert sum(pair_counts) < 3 * len(rows)


def test_near_threshold_texts_use_block_comparison_instead_of_candidate_pairs(
    spark, monkeypatch
):
    rows, pair_counts, verify = [], [], NearDuplicateDetector._confirmed
    for base_text, num_edits in [
        (generate_text(1, 150), 3),
        (generate_text(2, 700), 16),
    ]:
        rows += [
            (len(rows) + n, apply_random_edits(base_text, num_edits + n % 2, n))
            for n in range(200)
        ]

    def count_and_verify(self, candidates, texts):
        pair_counts.append(candidates.distinct().count())
        return verify(self, candidates, texts)

    monkeypatch.setattr(NearDuplicateDetector, "_confirmed", count_and_verify)
    monkeypatch.setattr("tidehouse.llm.near_duplicates.BLOCK_BYTES", 100_000)
    assert row_multiset(
        NearDuplicateDetector().groups(documents(spark, rows))
    ) == Counter(brute_force(rows))
    assert sum(pair_counts) < 15 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 500) * 400
    rows = [
        (5, long_text),
        (4, long_text + " more"),
        (4, long_text + " more"),
        (5, "other"),
        (6, None),
        (7, None),
        (None, "alone"),
    ]
    deduped_df = NearDuplicateDetector().remove(
        documents(spark, rows, "key", "row", "repeated")
    )
    assert row_multiset(deduped_df) == Counter(
        (*row, "clash", "clash", "clash") for row in rows[2:]
    )
    assert NearDuplicateDetector().remove(documents(spark, [])).isEmpty()
