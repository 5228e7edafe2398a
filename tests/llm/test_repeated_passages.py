"""Test removal of passages seen in earlier documents against a brute-force n-gram index."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casedesk.llm.arrays import mix64
from casedesk.llm.recompression import window_anchors
from casedesk.llm.repeated_passages import remove_repeated_passages
from casedesk.llm.words import hashed_words
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    with_clashing_columns,
    split_words,
)


def by_brute_force(rows, length):
    def iter_windows(doc_id, words):
        offsets = range(len(words) - length + 1) if doc_id is not None else ()
        return ((i, tuple(words[i : i + length])) for i in offsets)

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, window in iter_windows(doc_id, split_words(text)):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in iter_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(length)
        }
        kept_words = [word for i, word in enumerate(words) if i not in removed_indices]
        yield doc_id, len(words), len(removed_indices), kept_words


def assert_matches_reference(spark, rows, length):
    deduplicated = remove_repeated_passages(
        make_documents_df(spark, rows), length
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated
    ]
    assert_same_rows(actual, by_brute_force(rows, length))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab\x00é \n\x0b\u00a0", max_size=50).map(lambda x: x * 3)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts += ["y" * 40 + "a " + "y" * 40 + "b " + "y" * 32 + " " + "y" * 33]
    ((_, hashed),) = hashed_words(pa.array(texts, pa.string()))
    assert np.diff(hashed.bounds).tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashed.hashes)))
        == len(set(words))
        == len(set(hashed.hashes))
    )


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
def test_window_anchor_is_position_independent(vocabulary):
    hashes = mix64(
        np.random.default_rng(vocabulary).integers(0, vocabulary, 400).astype(np.uint64)
    )
    expected = [
        window_anchors(hashes[offset : offset + 50], 50)[0] for offset in range(351)
    ]
    assert window_anchors(hashes, 50).tolist() == expected


def test_many_windows_share_one_anchor():
    anchors = window_anchors(mix64(np.arange(20_000, dtype=np.uint64)), 50)
    assert len(set(anchors)) < len(anchors) / 10


def test_removes_full_duplicate_passages_from_later_documents(large):
    rng = Random(3)
    base = random_text(rng, 400)
    passage = split_words(random_text(rng, 70))
    texts = [
        replace_random_words(rng, base, 3),
        base.replace(" ", "\n\t"),
        base.upper(),
        *[base] * 25,
    ]
    texts += [
        " ".join([random_text(rng, 20), *passage[:n], random_text(rng, 9)])
        for n in range(48, 71)
    ]
    texts += [
        "ha " * 200,
        "ha " * 50,
        "ha " * 49,
        f"{random_text(rng, 60_000)} {base}",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    assert_matches_reference(large, list(enumerate(texts, start=-9)), 50)


@pytest.mark.parametrize("length", [1, 11])
def test_removes_random_repeats_with_small_vocabulary(spark, length):
    rng = Random(length)
    texts = [random_text(rng, rng.randrange(70), vocabulary=2) for _ in range(60)]
    assert_matches_reference(spark, list(enumerate(texts)), length)


def test_handles_duplicate_and_null_ids(spark):
    rows = [(1, "a b c"), (2, "x a b c")] * 2 + [(2, "x a b"), (None, "a b c")]
    assert_matches_reference(spark, rows, 3)


def test_preserves_whitespace_and_extra_columns_and_handles_empty_input(spark):
    rows = [(1, "a b c"), (2, " Title\n\na  b c\nend.\n"), (3, None)]
    result_df = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, rows)), 3
    )
    assert sorted((row.doc_id, row.text, row.cut) for row in result_df.collect()) == [
        (1, "a b c", "mine"),
        (2, " Title\n\nend.\n", "mine"),
        (3, None, "mine"),
    ]
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
