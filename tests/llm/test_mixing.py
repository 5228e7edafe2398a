"""Tests for source mixing: hand-computed targets and pivotal rounding invariants."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from casedesk.llm.mixing import apply_mix, cycled_weights, pivotal_rounding, plan_mix
from tests.comparing import collect_sorted
from tests.llm.corpus import with_clashing_columns

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_rounding_preserves_inclusion_probabilities_and_weighted_sum():
    rng = Random(10)
    probabilities = [0.1, 0.9, 0.5, 0.3, 0.75]
    sizes = [40, 7, 7, 100, 1]
    outcomes = np.array(
        [
            pivotal_rounding(probabilities, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)
    assert outcomes @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert (((outcomes > 0) & (outcomes < 1)).sum(axis=1) <= 1).all()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(source,) for source in ("a", None, "Z", "é", "a")], "source string"
    )
    weights_df = cycled_weights(docs, [5.0, 2.0, 1.0])
    assert dict(weights_df.collect()) == {"Z": 5, "a": 2, "é": 1, None: 5}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 1000 words, a would get 500 but is capped at 30. That raises b to 388, capped at 300.
    sizes = {"a": 10, "b": 100, "c": 440, None: 450}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    plan_rows = (
        plan_mix(spark.createDataFrame(rows, SCHEMA), weights_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.target for row in plan_rows] == pytest.approx(
        [30, 300, 670 / 3, 1340 / 3]
    )
    assert [row.copies for row in plan_rows] == [3, 3, 1, 1]


def test_deep_reduction_tree_meets_targets_regardless_of_partitioning(large):
    rng = Random(11)
    sources = ["hot"] * 5 + ["b", "c", None]
    rows = [
        (doc_id, "w " * rng.randrange(60), rng.choice(sources)) for doc_id in range(900)
    ]
    docs = large.createDataFrame(rows, SCHEMA)
    weights_df = cycled_weights(docs, [5.0, 2.0, 1.0])
    plan_df = plan_mix(docs, weights_df, fan_in=10)
    sampled_words = defaultdict(int)
    for row in plan_df.collect():
        sampled_words[row.source, row.target] += row.taken
        assert row.taken == row.copies * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    assert plan_df.count() == 900
    assert all(
        abs(n_words - target) <= 30 for (_, target), n_words in sampled_words.items()
    )
    assert collect_sorted(
        plan_mix(docs.repartition(5), weights_df, fan_in=10)
    ) == collect_sorted(plan_df)
    assert collect_sorted(
        plan_mix(docs, weights_df, fan_in=10, seed=1)
    ) != collect_sorted(plan_df)


def test_targets_for_many_sources_match_iterative_redistribution(spark):
    rng = Random(17)
    sizes = np.array([rng.choice([0, 1, 2, 40]) for _ in range(30_000)])
    weights = np.resize([5.0, 2.0, 1.0], len(sizes))
    targets = np.zeros(len(sizes))
    while (excess := sizes.sum() - targets.sum()) > 1e-6:
        active_weights = weights * (targets < 3 * sizes)
        targets = np.minimum(
            targets + excess * active_weights / active_weights.sum(), 3 * sizes
        )
    rows = [
        (doc_id, "w " * size, f"{doc_id:05d}")
        for doc_id, size in enumerate(sizes.tolist())
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan_df = plan_mix(docs, cycled_weights(docs, [5.0, 2.0, 1.0])).orderBy("doc_id")
    assert [row.target for row in plan_df.collect()] == pytest.approx(targets)


def test_handles_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "", "empty"),
    ]
    rows += [(4, "w " * 100_000, "unlisted")]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    weights_df = spark.createDataFrame(
        [("x", 1.0), ("empty", 1.0), ("gone", 9.0)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(docs, weights_df)
    assert collect_sorted(plan_df.select("doc_id", "size", "copies")) == [
        (1, 4, 3),
        (2, 0, 0),
        (3, 0, 0),
        (4, 100_000, 0),
        (None, 1, 3),
    ]
    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert (
        collect_sorted(mixed_df.select("doc_id", "copies"))
        == [(1, "mine")] * 6 + [(None, "mine")] * 3
    )


def test_empty_input_returns_empty_mix(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert apply_mix(docs, plan_mix(docs, cycled_weights(docs, [1.0]))).collect() == []
