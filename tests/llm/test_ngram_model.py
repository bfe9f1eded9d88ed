"""Test the interpolated n-gram model against a dictionary-based reference that runs EM over individual tokens."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower, generate_text, words
from tidehouse.llm import plans
from tidehouse.llm.ngram_model import fit_mixture_weights, score_documents


def extract_ngrams(text, order):
    tokens = ["<start> "] * (order - 1) + words(lower(text)) + ["<end> "]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def count(texts, order):
    counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order)
    )
    return counts, Counter(ngram[:-1] for ngram in counts.elements())


def brute_force(train_texts, texts, order):
    ngram_counts, context_counts = count(train_texts, order)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def estimate_probs(text, excluded_ngrams, excluded_contexts):
        for window in extract_ngrams(text, order):
            probs = [1 / (vocab_size + 1)]
            for ngram in (window[-length:] for length in range(1, order + 1)):
                if context_count := context_counts[ngram[:-1]] - (
                    excluded_contexts[ngram[:-1]] if ngram[:-1] else 0
                ):
                    probs.append(
                        (ngram_counts[ngram] - excluded_ngrams[ngram]) / context_count
                    )
                    bucket = (len(ngram), context_count.bit_length())
            yield bucket, probs

    held_out, weights = defaultdict(list), {}
    for text in train_texts:
        for bucket, probs in estimate_probs(text, *count([text], order)):
            held_out[bucket].append(probs)
    for bucket, estimates in held_out.items():
        mixture_weights = np.ones(bucket[0] + 1)
        estimates = np.array(estimates)
        for _ in range(100):
            mixture_weights = 1 + (
                estimates * mixture_weights / (estimates @ mixture_weights)[:, None]
            ).sum(axis=0)
        weights[bucket] = mixture_weights

    for text in texts:
        counts = [ngram_counts[window[-1:]] for window in extract_ngrams(text, order)]
        base_score = sum(
            math.log10((c + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for c in counts
        )
        interpolated = (
            np.average(probs, weights=weights.get(bucket))
            for bucket, probs in estimate_probs(text, *count([], 1))
        )
        yield len(counts), sum(c > 0 for c in counts), total_tokens, base_score, sum(
            map(math.log10, interpolated)
        )


@pytest.mark.parametrize(
    "order, shard_bytes", [(3, 2**20), (3, 2000), (1, 5000), (5, 5000)]
)
def test_scores_match_reference_model(spark, order, shard_bytes):
    rows = [
        (n, f"{generate_text(n, 60, vocabulary=200)} {generate_text(n % 7, 15)}")
        for n in range(80)
    ] + EDGE_CASE_ROWS
    docs = documents(spark, rows, "score", "trained_on")
    scored_df = score_documents(docs, pmod("doc_id", lit(4)) > 0, order, shard_bytes)
    actual = scored_df.select(
        "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 4]
    expected = brute_force(train_texts, [text for _, text in rows], order)
    actual, expected = (
        np.array(sorted(np.round(list(results), 6).tolist()))
        for results in (actual, expected)
    )
    assert actual[:, :4] == pytest.approx(expected[:, :4], abs=1e-5)
    assert actual[:, 4] == pytest.approx(expected[:, 4], rel=0.02, abs=0.02)


def test_em_recovers_mixture_weights_per_bucket():
    estimates = np.array([[0.9, 0.2], [0.1, 0.8]] * 2)
    token_counts = 1e6 * np.concatenate(
        [estimates[:2] @ [0.3, 0.7], estimates[:2] @ [0.8, 0.2]]
    )
    weights = fit_mixture_weights(
        np.array([0, 0, 1, 1]), estimates, token_counts, np.ones((2, 2))
    )
    assert weights == pytest.approx(np.array([[0.3, 0.7], [0.8, 0.2]]), abs=1e-3)


def test_scores_are_zero_without_training_documents(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(None).cast("boolean")
    )
    assert sorted(scored_df.collect()) == [
        (1, False, 3, 0, 0.0, 0.0, 0),
        (2, False, 1, 0, 0.0, 0.0, 0),
    ]
    assert score_documents(documents(spark, []), lit(True)).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, corpus_dir):
    score, base_score = (
        plans.lm_scoring(spark, corpus_dir)
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert base_score < score < 0
