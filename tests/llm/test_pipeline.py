"""Test corpus pipeline stages individually and end to end, and plans against their reference SQL."""

import duckdb
import pytest

import corpus_pipeline
from tests.helpers import row_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tidehouse.llm import plans, plans_sql
from tidehouse.llm.tasks import store

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = generate_text(-1000, 30)
PASSAGE = generate_text(-2000, 60)


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, "xx", None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    create_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {n: generate_text(n, 100) for n in range(10)}
    texts |= {
        20: None,
        21: "1 2 3",
        30: texts[0],
        31: f"{texts[1]} more",
        40: f"{generate_text(40, 99)} {PASSAGE}",
    }
    texts |= {
        41: f"<{PASSAGE}>",
        42: PASSAGE[:100],
        50: f"{generate_text(50, 99)} {ITEM}",
    }
    data_dir = write_tables(spark, tmp_path, texts)
    docs = plans.read_table(spark, data_dir, "documents")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {30, 31}, {42}, {50}]
    ):
        input_docs, docs = docs, store(stage(spark, docs, data_dir))
        assert docs.schema == input_docs.schema
        assert {
            row.doc_id for row in input_docs.join(docs, "doc_id", "left_anti").collect()
        } == dropped_ids
    expected_texts = {n: texts[n] for n in [*range(10), 40]} | {41: "<>"}
    assert row_multiset(docs) == row_multiset(
        [(n, text, "xx", None, len(text)) for n, text in expected_texts.items()]
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(expected_texts)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path, name, stage):
    conflicting_columns = (
        "lang",
        "score",
        "kept",
        "spans",
        "rest",
        "row",
        "key",
        "n_bytes",
        "length",
        "offset",
        "odd.name",
    )
    docs = documents(spark, EDGE_CASE_ROWS, *conflicting_columns)
    result_df = stage(spark, docs, write_tables(spark, tmp_path, {}))
    assert not result_df.isEmpty()
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        assert {row[2:] for row in result_df.collect()} == {
            ("clash",) * len(conflicting_columns)
        }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).isEmpty()


@pytest.mark.parametrize("plan", [plans.near_duplicates, plans.decontamination])
def test_plans_match_reference_sql(spark, corpus_dir, plan):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(getattr(plans_sql, plan.__name__.upper()))
    actual = plan(spark, corpus_dir)
    assert actual.columns == expected.columns and row_multiset(actual) == row_multiset(
        expected.fetchall()
    )
