"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from casedesk.llm import jaccard_join
from casedesk.llm.jaccard_join import near_duplicate_groups
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    with_clashing_columns,
    split_words,
)


def get_shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_reference(rows, size, threshold):
    shingles = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(overlap, len(shingles[a] | shingles[b])) >= Fraction(
            str(threshold)
        ):
            new_root, old_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def assert_matches_reference(spark, texts, size, threshold):
    rows = list(enumerate(texts, start=-3))
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), size, threshold)
    assert_same_rows(groups_df.collect(), brute_force_reference(rows, size, threshold))


def test_matches_reference_for_duplicates_chains_and_edge_cases(large):
    rng = Random(4)
    base_text = random_text(rng, 200)
    long_text = random_text(rng, 40_000)
    passage = random_text(rng, 90)
    texts = [
        base_text.upper(),
        *[base_text] * 15,
        *(replace_random_words(rng, base_text, n % 7) for n in range(30)),
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        "É b",
        "é B",
        "é\tb",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{passage} {random_text(rng, n)}" for n in range(0, 40, 2)]
    chain_words = split_words(random_text(rng, 300, vocabulary=10**9))
    texts += [" ".join(chain_words[start : start + 103]) for start in range(0, 160, 8)]
    # 17 of 20 shingles is exactly 0.85; 16 of 19 is just below the threshold.
    texts += [
        " ".join(chain_words[start:end])
        for start, end in [(260, 280), (260, 283), (278, 297), (278, 300)]
    ]
    rng.shuffle(texts)
    assert_matches_reference(large, texts, 4, 0.85)


@pytest.mark.parametrize(("size", "threshold"), [(1, 0.7), (2, 0.45)])
def test_finds_edges_missed_by_hubs_with_small_vocabulary(spark, size, threshold):
    rng = Random(size)
    texts = [random_text(rng, rng.randrange(1, 14), 24 // size**2) for _ in range(250)]
    assert_matches_reference(spark, texts, size, threshold)


def test_large_near_duplicate_group_is_verified_against_few_hosts(spark, monkeypatch):
    def verify_and_count_hosts(members_df, **kwargs):
        host_counts.append(
            members_df.filter("is_host").select("doc_id").distinct().count()
        )
        return original_verify(members_df, **kwargs)

    host_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", verify_and_count_hosts)
    rng = Random(5)
    base_text = random_text(rng, 200)
    rows = [(doc_id, replace_random_words(rng, base_text, 1)) for doc_id in range(600)]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows))
    assert collect_sorted(groups_df.select("component_id").distinct()) == [(0,)]
    assert sum(host_counts) < 10


def test_near_threshold_pairs_match_reference_across_many_tiles(large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_DOCUMENTS", 40)
    monkeypatch.setattr(jaccard_join, "MATRIX_COLUMNS", 64)
    rng = Random(6)
    base_text = random_text(rng, 200)
    assert_matches_reference(
        large, [replace_random_words(rng, base_text, 3) for _ in range(300)], 4, 0.85
    )


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [(1, "a b"), (2, "a b"), (2, "a b"), (2, "c d"), (3, "c d"), (None, "a b")]
    groups_df = near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted(groups_df.select("doc_id", "component_id")) == [
        *[(doc_id, 1) for doc_id in (1, 2, 2, 2, 3)],
        (None, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
