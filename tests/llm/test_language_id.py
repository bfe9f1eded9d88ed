"""Test ByteCNN gradients against finite differences, and language identification on unseen text."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.helpers import row_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tidehouse.llm import plans
from tidehouse.llm.byte_cnn import ByteCNN
from tidehouse.llm.language_id import LanguageIdentifier

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
EXAMPLES = [
    (n, generate_text(n, 40, LETTERS[lang]), lang)
    for n, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 10)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        create_df(
            spark, [*EXAMPLES, (1, None, "dd"), (2, "text", None)], LABELLED_SCHEMA
        ),
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(*(weights.astype(float) for weights in ByteCNN.untrained(3, rng)))
    windows = rng.integers(257, size=(6, 20))
    labels = rng.integers(3, size=6)
    for weights, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), weights.shape)
        losses = []
        for delta in (1e-6, -1e-6):
            weights[index] += delta
            losses.append(
                -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()
            )
        assert (losses[0] - losses[1]) / 1e-6 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_predicts_from_full_text_and_learns_rare_languages(spark, identifier):
    rows = [
        (n, generate_text(-n, 12, alphabet))
        for n, alphabet in enumerate(LETTERS.values(), 1)
    ]
    rows.append(
        (
            4,
            generate_text(4, 500, LETTERS["aa"])
            + f" {generate_text(5, 500, LETTERS['bb'])}" * 500,
        )
    )
    predictions_df = identifier.predict(documents(spark, rows))
    assert dict(predictions_df.select("doc_id", "lang_pred").collect()) == {
        1: "aa",
        2: "bb",
        3: "cc",
        4: "bb",
    }


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = identifier.predict(
        documents(spark, EDGE_CASE_ROWS, "score", "lang_pred")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in LETTERS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_language_filter_preserves_input_columns(spark, identifier):
    mixed_text = " ".join(
        generate_text(1, 200, alphabet) for alphabet in LETTERS.values()
    )
    docs = documents(
        spark,
        [(1, EXAMPLES[0][1]), (2, "123"), (3, None), (4, mixed_text)],
        "score",
        "row",
    )
    assert row_multiset(identifier.accepted(docs, min_score=0.7)) == {
        (1, EXAMPLES[0][1], "clash", "clash"): 1
    }
    assert identifier.accepted(documents(spark, [])).isEmpty()


def test_model_is_independent_of_partitioning(spark, identifier):
    retrained = LanguageIdentifier.fit(
        create_df(spark, EXAMPLES[::-1], LABELLED_SCHEMA).repartition(5), steps=150
    )
    assert all(
        np.array_equal(*pair)
        for pair in zip(retrained.network, identifier.network, strict=True)
    )


@pytest.mark.parametrize(
    "examples, expected", [([], ("und", 0)), (EXAMPLES[:1], ("aa", 1))]
)
def test_fit_handles_zero_or_one_language(spark, examples, expected):
    predictions_df = LanguageIdentifier.fit(
        create_df(spark, examples, LABELLED_SCHEMA)
    ).predict(documents(spark, [(1, "text")]))
    assert predictions_df.select("lang_pred", "score").first() == expected


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir):
    joined_df = plans.language_id(spark, corpus_dir).join(
        plans.read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.filter("held_out").agg(expr("avg(int(lang = lang_pred))")).first()[0]
        > 0.98
    )
