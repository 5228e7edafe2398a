"""Test byte-level substring deduplication against a brute-force sliding-window count."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casedesk.llm.burrows_wheeler import lcp_array, suffix_array
from casedesk.llm.repeated_bytes import remove_repeated_bytes
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"]


def by_brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_windows(doc_id, data):
        offsets = range(len(data) - length + 1) if doc_id is not None else ()
        return ((offset, data[offset : offset + length]) for offset in offsets)

    counts = Counter(window for doc in encoded_docs for _, window in iter_windows(*doc))
    for doc_id, data in encoded_docs:
        removed = np.zeros(len(data), bool)
        for offset, window in iter_windows(doc_id, data):
            removed[offset : offset + length] |= counts[window] > 1
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        yield doc_id, len(data), removed.sum(), sum(
            is_removed for is_removed, _ in groupby(removed)
        ), kept_bytes


def assert_matches_reference(spark, rows, length, **options):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), length, **options
    ).select(*RESULT_COLUMNS)
    assert_same_rows(result_df.collect(), by_brute_force(rows, length))


@settings(deadline=None, database=None)
@given(st.text("ab\x00", min_size=1, max_size=80), st.integers(1, 30))
def test_lcp_array_from_bwt_matches_brute_force(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_offsets = suffix_array(data, limit)
    prefixes = [
        (text * (limit + 1))[offset : offset + limit] for offset in suffix_offsets
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        next((i for i in range(limit) if a[i] != b[i]), limit)
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert lcp_array(data[suffix_offsets - 1], limit).tolist() == [0, *expected]


def test_removes_full_duplicate_spans_within_and_across_documents(spark):
    rng = Random(1)
    base = random_text(rng, 600)
    passage = random_text(rng, 120)
    texts = [
        base,
        base,
        replace_random_words(rng, base, 4),
        passage[:399],
        "é" * 200,
        "é" * 201,
        "z" * 401,
    ]
    texts += [
        f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}" for _ in range(5)
    ]
    repeated = random_text(rng, 100)
    boundary = random_text(rng, 100)
    texts += [
        f"{repeated}|{random_text(rng, 30_000)}|{repeated}",
        f"<{boundary[:400]}>",
        f"[{boundary[:400]}]",
    ]
    assert_matches_reference(spark, list(enumerate(texts + EDGE_CASE_TEXTS)), 400)


@pytest.mark.parametrize("length", [1, 13])
def test_removes_random_repeats_with_small_alphabet(spark, length):
    rng = Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    assert_matches_reference(
        spark, list(enumerate([*texts, "cdcdcdcdcdcdcdc", "q"])), length
    )


def test_repartitions_oversized_blocks_for_frequent_passage(large):
    rng = Random(2)
    passage = random_text(rng, 14)
    texts = [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(40)
    ]
    texts += ["-" * count for count in range(55, 75)]
    assert_matches_reference(
        large, list(enumerate(texts + texts[:1] * 30)), 60, max_block_bytes=200
    )


def test_handles_duplicate_and_null_ids(spark):
    first = "abcdefghijkl"
    second = "mnopqrstuvwx"
    duplicate = "0123456789"
    assert_matches_reference(
        spark,
        [(1, first), (1, second), (2, duplicate), (2, duplicate), (None, first)],
        8,
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, [(1, "abcabc")]))
    (row,) = remove_repeated_bytes(docs_df, 3).collect()
    assert (row.n_removed, row.places, row["odd.name"], row.text) == (
        6,
        "mine",
        "mine",
        "abcabc",
    )
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
