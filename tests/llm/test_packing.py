"""Tests for tokenization and packing: exact round trips and bounds on the optimal bin count."""

import os
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casedesk.llm import tokens
from casedesk.llm.bins import best_fit_decreasing, bin_count_lower_bound
from casedesk.llm.packing import assemble_sequences, pack_pieces
from casedesk.llm.queries import TOKENIZER_FILE
from casedesk.llm.tokens import tokenize_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [i for i, load in enumerate(loads) if load + first <= capacity]
    candidates = [
        (*loads, first),
        *((*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in feasible_bins),
    ]
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def assert_gapless(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, database=None)
@given(st.integers(1, 21), st.lists(st.integers(0, 20), max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    lengths_array = np.array(lengths, np.int64)
    loads = np.bincount(best_fit_decreasing(lengths_array, capacity), lengths_array)
    assert (loads <= capacity).all()
    assert sum(lengths) / capacity <= bin_count_lower_bound(lengths_array, capacity)
    assert (
        bin_count_lower_bound(lengths_array, capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(loads)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 100, 50), ([96] * 100 + [5] * 40, 102)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > sum(lengths) / 100 + 1
    )


@pytest.mark.parametrize(
    ("name", "by_words"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_tokenizer_output(spark, name, by_words):
    texts = [*EDGE_CASE_TEXTS, "It's J\u030c \u0301e ΟΔΟΣ 12<|endoftext|>"]
    texts += ["a " * 15, "a " * 16, "xy" * 900]
    rows = [
        *enumerate([*texts, random_text(Random(7), 5000)]),
        (1, ""),
        (None, "no id"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 16)):
            piece_tokens = token_ids[start : start + 16]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    docs = with_clashing_columns(make_documents_df(spark, rows))
    pieces_df = tokenize_pieces(docs, tokenizer_path(name), 16, 1, by_words)
    assert_same_rows(pieces_df.collect(), expected)


def test_word_encoder_matches_text_encoder_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_WORDS", 64)
    monkeypatch.setattr(tokens, "MEMORY_IDS", 150)
    tokenizer_json = Tokenizer.from_file(tokenizer_path()).to_str()
    word_encoder = tokens.WordEncoder(tokenizer_json)
    text_encoder = tokens.TextEncoder(tokenizer_json)
    rng = Random(16)
    for _ in range(30):
        texts = pa.array([f" {random_text(rng, 8, vocabulary=120)}\n", ""])
        assert word_encoder(texts).to_pylist() == text_encoder(texts).to_pylist()
    assert 0 < word_encoder.n_pooled <= 150


def test_pieces_round_trip_through_assembled_sequences(spark):
    rng = Random(8)
    docs = make_documents_df(
        spark, [(doc_id, random_text(rng, rng.randrange(40))) for doc_id in range(80)]
    )
    packed_df = pack_pieces(
        tokenize_pieces(docs, tokenizer_path(), 64, 1, by_words=True), 64, 50
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(packed_df.collect(), 64) == len(sequences)
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and row.doc_id in sequence.doc_ids
        )


def test_exchange_rounds_reduce_sequence_count_and_close_optimality_gaps(spark):
    rng = Random(9)
    pieces_df = spark.createDataFrame(
        [(rng.randint(15, 60),) for _ in range(3000)], "length int"
    )
    baseline_rows, exchanged_rows = (
        pack_pieces(pieces_df, 100, 60, rounds).collect() for rounds in (0, 3)
    )
    assert len(exchanged_rows) == 3000 and assert_gapless(
        exchanged_rows, 100
    ) < assert_gapless(baseline_rows, 100)
    assert sum(row.gap == 0 for row in exchanged_rows) > sum(
        row.gap == 0 for row in baseline_rows
    )


def test_handles_duplicates_invalid_lengths_extra_columns_and_empty_input(spark):
    pieces_df = spark.createDataFrame([(5,)] * 4 + [(None,), (0,), (11,)], "length int")
    packed_rows = pack_pieces(with_clashing_columns(pieces_df), 10).collect()
    assert assert_gapless([row for row in packed_rows if row.length == 5], 10) == 2
    unassigned_rows = [
        (row.sequence_id, row.item) for row in packed_rows if row.length != 5
    ]
    assert unassigned_rows == [(None, "mine")] * 3
    empty_df = tokenize_pieces(make_documents_df(spark, []), tokenizer_path(), 16, 1)
    assert pack_pieces(empty_df, 16).collect() == []
