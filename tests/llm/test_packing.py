"""Test token pieces against the reference tokenizer, and sequence packing against capacity and efficiency bounds."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.helpers import row_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tidehouse.llm import plans
from tidehouse.llm.packing import SequencePacker, best_fit, assemble_sequences
from tidehouse.llm.text import TextBatch
from tidehouse.llm.tokenizing import Encoder, tokenize_into_pieces

FRAGMENTS = [
    *"aZ9.,!?:;'é \n\t\x0b\x1c ́;Σİ雪🙂",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


def tokenizer_file(name=plans.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[plans.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def brute_force(rows, max_length):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, index, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def count_contiguous_sequences(layout_df, capacity):
    pieces_by_sequence = defaultdict(list)
    for row in layout_df.collect():
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(pieces_by_sequence)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4))
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(TextBatch.of(pa.array(texts, pa.string())))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encodes_correctly_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr("tidehouse.llm.tokenizing._REMEMBERED_BYTES", 2000)
    tokenizer_json = tokenizer_file().read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in (generate_text(n, 50, vocabulary=300) for n in range(20)):
        ids, _ = encoder.encode(TextBatch.of(pa.array([text])))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([5, 7, 3, 4, 2], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])


def test_packed_sequences_preserve_all_tokens(spark):
    rows = [(n, generate_text(n, 3 * n)) for n in range(40)] + EDGE_CASE_ROWS
    pieces_df = tokenize_into_pieces(
        documents(spark, rows, "length", "piece"), tokenizer_file(), 64, 1
    )
    actual = Counter(
        (
            piece.doc_id,
            piece.piece,
            64 * piece.piece,
            piece.length,
            row.ids[4 * piece.offset :][: 4 * piece.length],
        )
        for row in assemble_sequences(
            SequencePacker(64, slack=0, group_items=40, fan_in=2).place(pieces_df)
        ).collect()
        for piece in row.pieces
    )
    assert actual == Counter(brute_force(rows, 64))


def test_merging_underfull_bins_packs_small_groups_efficiently(spark):
    rng = random.Random(0)
    rows = [(rng.randint(1, 30), 0, 0) for _ in range(2000)]
    layout_df = SequencePacker(1000, group_items=20, fan_in=4).place(
        create_df(spark, rows, "length int, item int, offset int")
    )
    assert (
        layout_df.columns == ["length", "item", "sequence_id", "offset"]
        and layout_df.count() == 2000
    )
    assert (
        count_contiguous_sequences(layout_df, 1000)
        < 1.35 * sum(row[0] for row in rows) / 1000
    )


def test_handles_pieces_over_half_capacity_and_empty_input(spark):
    packer = SequencePacker(100, group_items=16, fan_in=4)
    assert (
        count_contiguous_sequences(
            packer.place(create_df(spark, [(51,)] * 200, "length int")), 100
        )
        == 200
    )
    assert packer.place(
        tokenize_into_pieces(documents(spark, []), tokenizer_file(), 100, 1)
    ).isEmpty()


@pytest.mark.parametrize("length", [101, None])
def test_rejects_oversized_or_null_piece_length(spark, length):
    with pytest.raises(PythonException, match="between 0 and 100"):
        SequencePacker(100).place(create_df(spark, [(length,)], "length int"))


def test_packs_generated_corpus_near_optimally(spark, corpus_dir):
    layout_df = plans.sequence_packing(spark, corpus_dir)
    rows = (
        plans.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in brute_force(rows, 4096)]
    assert row_multiset(layout_df.drop("sequence_id", "offset")) == Counter(expected)
    assert (
        count_contiguous_sequences(layout_df, 4096)
        <= 1.01 * sum(piece[3] for piece in expected) / 4096
    )
