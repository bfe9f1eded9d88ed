"""Tests for text statistics, quantile sketches, per-group quality rules and the quality classifier."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.helpers import row_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tidehouse.llm import plans
from tidehouse.llm.quality_classifier import QualityClassifier, feature_columns
from tidehouse.llm.quality_rules import QualityRules
from tidehouse.llm.quantile_sketch import RELATIVE_ERROR, QuantileSketches
from tidehouse.llm.statistics import with_statistics
from tidehouse.operators import skew

GROUPED_SCHEMA = "doc_id bigint, text string, lang string, source string"


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(set(tokens)),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["a ", "a ", "A", "é ", "#", "\n", "\r\n", " "], k=n)))
        for n in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1, "x y z"),
        (2, "x y z"),
        (3, "x y z"),
        (4, f"{generate_text(4, 2000)}\n" * 100),
    ]
    stats_df = with_statistics(documents(spark, rows, "n_words"))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_distinct_words",
    )
    assert row_multiset(stats_df.select("doc_id", *columns)) == Counter(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 5001)
    rows = [("all", n % 7, value) for n, value in enumerate(values)]
    df = create_df(spark, rows, "name string, part int, value double")
    merged = QuantileSketches.of(df, ["name", "part"], "value").merged(["name"])
    assert row_multiset(merged.bins) == row_multiset(
        QuantileSketches.of(df, ["name"], "value").bins
    )
    actual = merged.quantiles({"low": 0.1, "median": 0.5}).first()
    exact = np.quantile(values, [0.1, 0.5], method="inverted_cdf")
    assert actual["count"] == 5001 and [actual.low, actual.median] == pytest.approx(
        exact, rel=RELATIVE_ERROR
    )


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_outlier_thresholds_depend_on_source(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    table_text = generate_text(0, 80).replace(" ", "| ")
    rows = [(n, generate_text(n, 80), "xx", "news") for n in range(400)]
    rows += [
        (n, generate_text(n, 80).replace(" ", "| "), "xx", None)
        for n in range(400, 460)
    ]
    rows += [
        (n, generate_text(n, 80).replace(" ", "| "), None, "lists")
        for n in range(460, 520)
    ]
    rows += [
        (1000, table_text, "xx", "news"),
        (1001, table_text, "xx", "small"),
        (1002, table_text, "rare", "small"),
    ]
    rows += [(1003, table_text, None, "small")]
    result_df = QualityRules().judge(create_df(spark, rows, GROUPED_SCHEMA))
    assert result_df.count() == len(rows)
    rejected = {
        row.doc_id: row.outliers for row in result_df.filter("NOT kept").collect()
    }
    assert rejected == dict.fromkeys([1000, 1001, 1002], ["symbols", "punctuation"])


def test_base_rules_handle_edge_cases(spark):
    result_df = QualityRules().judge(
        documents(spark, EDGE_CASE_ROWS, "lang", "source", "kept", "group", "fences")
    )
    doc_stats = [(doc_id, brute_force(text)) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, stats[0] < 10 or 5 * stats[4] > stats[0])
        for doc_id, stats in doc_stats
    ]
    assert row_multiset(result_df.select("doc_id", "base_failed", "kept")) == Counter(
        (*row, not row[1]) for row in expected
    )
    assert QualityRules().judge(create_df(spark, [], GROUPED_SCHEMA)).isEmpty()
    assert (
        QualityRules()
        .judge(create_df(spark, [(None,) * 4], GROUPED_SCHEMA))
        .first()
        .kept
        is False
    )


def test_rules_keep_high_quality_and_drop_low_quality_documents(spark, corpus_dir):
    result_df = plans.quality_rules(spark, corpus_dir).join(
        plans.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        result_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_scores_match_discriminant_formula(spark):
    stats_df = with_statistics(
        documents(
            spark,
            [(n, generate_text(n, 20 + n % 50 * (1 + n % 2))) for n in range(300)],
        )
    )
    train_df = stats_df.withColumn("label", (col("doc_id") % 2).cast("int"))
    rows = (
        QualityClassifier.fit(train_df, 0.2, 0.1)
        .score(train_df)
        .select("label", "score", *feature_columns())
        .collect()
    )
    labels, scores, features = (
        np.array(rows)[:, index] for index in (0, 1, slice(2, None))
    )
    class_covs = [np.cov(features[labels == c].T, bias=True) for c in (0, 1)]
    densities = []
    for c in (0, 1):
        covariance = 0.8 * class_covs[c] + 0.1 * sum(class_covs)
        centered = features - features[labels == c].mean(axis=0)
        covariance = 0.9 * covariance + np.eye(len(covariance)) * (
            0.1 * covariance.diagonal().mean() + 1e-6
        )
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


@pytest.mark.parametrize(
    "label, constant", [("NULL", 0.5), ("1", 18 / 19), ("IF(n_words > 10, 1, 0)", None)]
)
def test_classifier_scores_edge_cases_for_any_label_distribution(
    spark, label, constant
):
    stats_df = with_statistics(documents(spark, EDGE_CASE_ROWS, "score", "x0"))
    classifier = QualityClassifier.fit(
        stats_df.withColumn("label", expr(f"int({label})"))
    )
    scores = [row.score for row in classifier.score(stats_df).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert constant is None or scores == pytest.approx([constant] * len(scores))
    assert classifier.score(with_statistics(documents(spark, []))).isEmpty()


def test_classifier_is_accurate_on_held_out_documents(spark, corpus_dir):
    scored_df = plans.quality_classifier(spark, corpus_dir).join(
        plans.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.1
