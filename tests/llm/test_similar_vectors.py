"""Test near-duplicate embedding detection against all-pairs cosine similarity."""

import numpy as np
import pytest

from casedesk.llm.cross_polytope import CrossPolytopeTables, hadamard, normalize_rows
from casedesk.llm.similar_vectors import near_duplicate_vectors
from tests.comparing import collect_sorted
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    noise = normalize_rows(
        noise - unit_vectors * np.sum(unit_vectors * noise, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise


def make_vectors_df(spark, vectors, labels):
    rows = [(i, vector.tolist(), int(labels[i])) for i, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def by_brute_force(vectors, labels, threshold):
    unit_vectors = normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = np.arange(len(unit_vectors))
    while (
        (propagated := np.where(adjacency, components, len(unit_vectors)).min(axis=1))
        != components
    ).any():
        components = propagated
    return [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_fast_transform_of_identity_is_hadamard_matrix():
    matrix = hadamard(np.eye(16))
    assert (np.abs(matrix) == 1).all() and (matrix @ matrix.T == 16 * np.eye(16)).all()


def test_lsh_hash_and_table_counts_grow_with_input_size():
    small_plan, large_plan = (
        CrossPolytopeTables.planned(n, 64, 0.93, 0.99, 8, 0) for n in (500, 10**9)
    )
    assert (
        small_plan.n_hashes < large_plan.n_hashes
        and small_plan.n_tables < large_plan.n_tables
    )


def test_counts_each_edge_once_when_cluster_spans_many_tiles(large):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(150, 48)))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 120, axis=0), 0.985)
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.955))
    vectors = np.concatenate(
        [base, cluster, *chain, cluster[[0] * 30], 1e200 * base[:9]]
    )
    vectors = rng.permutation(vectors)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    result_df = near_duplicate_vectors(
        make_vectors_df(large, vectors, labels), tile_rows=16
    )
    assert collect_sorted(result_df) == by_brute_force(vectors, labels, 0.93)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    neighbours = [make_vectors_at_cosine(rng, base[:1000], 0.930001)]
    neighbours += [make_vectors_at_cosine(rng, base[1000:], 0.929999)]
    result_df = near_duplicate_vectors(
        make_vectors_df(spark, np.concatenate([base, *neighbours]), np.zeros(4000))
    )
    link_counts = np.array([n_links for _, n_links, *_ in collect_sorted(result_df)])
    assert link_counts[:1000].mean() >= 0.99 and not link_counts[1000:2000].any()


def test_invalid_or_incomparable_rows_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    rows += [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [2.0, 0.1], 1),
        (None, [1.0, 0.0], 1),
    ]
    result_df = near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    singletons = [(i, 0, i, True) for i in (*range(12), 20, 21, 22)]
    assert collect_sorted(result_df) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty_df, within=None).collect() == []
    with pytest.raises(ValueError):
        near_duplicate_vectors(empty_df, threshold=1.5)
