"""Compare generic operators against brute-force results on data with hot keys, nulls and ties."""

import statistics
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)
from casedesk.operators.chains import compute_expected_moves
from casedesk.operators.components import with_component
from casedesk.operators.intervals import trim_overlaps
from casedesk.operators.lookups import broadcast_if_small, join_skewed
from casedesk.operators.medians import exact_medians
from casedesk.operators.merging import (
    DUPLICATE_KEY_ERROR,
    apply_updates,
    source_col,
    rows_to_insert,
)
from casedesk.operators.numbering import add_row_number_by_id
from casedesk.operators.sequences import apply_ordered_by_key
from casedesk.operators.skew import find_hot_keys, join_salted, split_by_hot_keys
from tests.comparing import assert_same_rows, collect_sorted

KEYS = ["hot", "hot", "hot", "a", "b", None]


def build_ordered_window():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture
def keyed(large):
    rng = Random(1)
    sparse_ids = [rng.randrange(-(2**63), 2**63) for _ in range(100)]
    ids = [*range(65_400, 65_700), *sparse_ids, -(2**63), 2**63 - 1]
    rows = [
        (rng.choice(KEYS), row_id, rng.choice([row_id % 997, None])) for row_id in ids
    ]
    return large.createDataFrame(
        [*rows, ("rare", 0, 1)], "key string, id bigint, value bigint"
    )


def test_row_numbers_match_window_function_for_dense_and_sparse_ids(keyed):
    expected_df = keyed.withColumn(
        "position", row_number().over(build_ordered_window())
    )
    assert collect_sorted(
        add_row_number_by_id(keyed, ["key"], "id", "position")
    ) == collect_sorted(expected_df)


def test_running_aggregates_carry_across_blocks(keyed):
    def add_running_aggregates(df, ordering):
        return ordering.with_seen(df, "value")

    expected_df = keyed.select(
        "*",
        count("value").over(build_ordered_window()),
        F.max("value").over(build_ordered_window()),
    )
    assert collect_sorted(
        apply_ordered_by_key(keyed, ["key"], ["id"], add_running_aggregates, keyed)
    ) == collect_sorted(expected_df)


def test_lag_and_lead_span_blocks_after_deduplication(keyed):
    def add_lag_and_lead(df, ordering):
        return ordering.with_next(
            ordering.with_previous(ordering.distinct(df), "id"), "id"
        )

    actual_df = apply_ordered_by_key(
        keyed.union(keyed), ["key"], ["id"], add_lag_and_lead, keyed
    )
    expected_df = keyed.select(
        "id",
        lag("id").over(build_ordered_window()),
        lead("id").over(build_ordered_window()),
    )
    assert collect_sorted(
        actual_df.select("id", "previous.id", "next.id")
    ) == collect_sorted(expected_df)


@pytest.mark.parametrize("n_rows", [2000, 8000])
def test_partition_size_stays_bounded_as_non_hot_keys_increase(large, n_rows):
    def select_partition_ids(df, ordering):
        with_next_df = ordering.with_next(ordering.distinct(df), "id")
        return with_next_df.select(spark_partition_id(), "next")

    large.conf.set("spark.casedesk.rowsPerTask", "200")
    input_df = large.range(n_rows).withColumn("key", floor(col("id") / 2))
    result_df = apply_ordered_by_key(
        input_df, ["key"], ["id"], select_partition_ids, input_df
    )
    partition_sizes = Counter(partition_id for partition_id, _ in result_df.collect())
    assert partition_sizes.total() == n_rows and max(partition_sizes.values()) < 300


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(large):
    def select_partition_ids(df, ordering):
        return ordering.with_previous(df, "id").select(spark_partition_id(), "previous")

    large.conf.set("spark.sql.adaptive.enabled", "false")
    input_df = (
        large.range(4000).withColumns({"key": lit("hot"), "at": lit(0)}).checkpoint()
    )
    result_df = apply_ordered_by_key(
        input_df, ["key"], ["at", "id"], select_partition_ids, input_df
    )
    assert (
        max(Counter(partition_id for partition_id, _ in result_df.collect()).values())
        < 2000
    )


def test_split_by_hot_keys_preserves_all_rows(keyed):
    non_hot_df, hot_df = split_by_hot_keys(keyed, "key", keyed)
    assert {row.key for row in non_hot_df.collect()} == {"rare", None}
    assert collect_sorted(non_hot_df.union(hot_df)) == collect_sorted(keyed)


def test_salt_bucket_count_scales_with_hot_key_size(large):
    df = large.createDataFrame(
        [("a",)] * 35 + [("b",)] * 10 + [(None,)] * 50, "key string"
    )
    assert collect_sorted(find_hot_keys(df, "key")) == [("a", 4)]
    assert collect_sorted(find_hot_keys(df, "key", row_weight=2)) == [
        ("a", 7),
        ("b", 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(large, keyed, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("rare", 3), (None, 4), ("unused", 5)]
    lookup_df = large.createDataFrame(lookup_rows, "key string, found int")
    actual_df = join_skewed(
        keyed, lookup_df, "key", how, source=lookup_df, spread_by=["id"]
    )
    assert collect_sorted(actual_df) == collect_sorted(
        keyed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_join_spreads_single_key_across_partitions(large, key):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    df = large.range(4000).withColumn("key", lit(key).cast("string")).checkpoint()
    lookup_df = large.createDataFrame([("hot", 1)], "key string, found int")
    joined_df = join_skewed(
        df, lookup_df, "key", "left", source=lookup_df, spread_by=["id"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "found").collect()
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 1400


def test_rows_are_repartitioned_before_widening_join_with_small_lookup(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    df = session.range(400).select((col("id") % 399).alias("id")).distinct()
    lookup_df = session.range(1).select(
        col("id").alias("key"), lit("long").alias("text")
    )
    keyed_df = df.withColumn("key", col("id") % 2)
    hot_keys_df = find_hot_keys(keyed_df, "key", row_weight=10_000)
    joined_df = join_salted(
        keyed_df, lookup_df, "key", "left", hot_keys_df, ["id"], widening=True
    )
    partition_ids = {
        row[0] for row in joined_df.select(spark_partition_id(), "text").collect()
    }
    assert len(partition_ids) == spark.sparkContext.defaultParallelism


def test_lookup_is_broadcast_only_when_known_to_be_small(spark):
    small_df = spark.range(10)
    huge_df = spark.range(10**12)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(huge_df) is huge_df
    assert broadcast_if_small(small_df, small_df, huge_df) is small_df


@pytest.mark.parametrize("block_length", [None, 1, 10])
def test_trim_overlaps_preserves_coverage_without_double_counting(spark, block_length):
    rng = Random(2)
    starts = [(rng.randrange(4), rng.randrange(-60, 200)) for _ in range(70)]
    intervals = [
        (key, start, start + rng.choice([1, 2, 10, 25])) for key, start in starts
    ] * 2
    intervals += [(9, 0, 10), (9, 10, 20), (9, 21, 30)]
    covered_units = defaultdict(set)
    for key, start, end in intervals:
        covered_units[key].update(range(start, end))
    expected = [
        (key, len(units), sum(unit - 1 not in units for unit in units))
        for key, units in covered_units.items()
    ]
    df = spark.createDataFrame(intervals, "key int, start bigint, end bigint")
    trimmed_by_key = trim_overlaps(df, "key", block_length).groupBy("key")
    totals_df = trimmed_by_key.agg(
        F.sum(col("end") - col("start")), count_if("begins_stretch")
    )
    assert_same_rows(totals_df.collect(), expected)


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = Random(3)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)] for size in range(1, 30)
    }
    groups[99] = [7.0] * 500 + [30.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key int, value double")
    medians_df = exact_medians(df, ["key"], "value", floor(col("value") / 5), "median")
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    hub_edges = [(node, 1000) for node in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *hub_edges, (2000, 2000), (5, 4)], "a int, b int"
    )
    expected = [list(range(301)), list(range(1000, 1200)), [2000], [3000]]
    nodes_df = spark.createDataFrame(
        [(node,) for component in expected for node in component], "node int"
    )
    components_df = (
        with_component(nodes_df, edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
    )
    assert sorted(sorted(members) for _, members in components_df.collect()) == expected


def test_expected_moves_include_self_loops(spark):
    counts = [(1, 2, 4), (2, 2, 1), (2, 3, 49), (3, None, 5)]
    transitions_df = spark.createDataFrame(
        counts, "state bigint, successor bigint, count bigint"
    )
    expected = [(1, 4, 1 + 50 / 49), (2, 50, 50 / 49), (3, 5, 0.0)]
    assert_same_rows(compute_expected_moves(transitions_df).collect(), expected)


def test_expected_moves_handle_many_states_and_high_probability_self_loop(spark):
    counts = [
        (0, 0, 99),
        (0, None, 1),
        *((state, state - 1, 3) for state in range(1, 1200)),
    ]
    transitions_df = spark.createDataFrame(
        counts, "state bigint, successor bigint, count bigint"
    )
    expected = [(state, 3 if state else 100, 99.0 + state) for state in range(1200)]
    assert_same_rows(compute_expected_moves(transitions_df).collect(), expected)


@pytest.fixture
def target(spark):
    return spark.createDataFrame(
        [(1, "a", "x"), (2, None, "y")], "id int, name string, tag string"
    )


def test_insert_skips_existing_keys(spark, target):
    source_df = spark.createDataFrame([(2, "b"), (3, "c")], "id int, name string")
    assert collect_sorted(rows_to_insert(target, source_df, "id")) == [(3, "c", None)]


def test_update_writes_nulls_and_respects_condition(spark, target):
    source_df = spark.createDataFrame(
        [(1, None), (2, "b"), (3, "c")], "id int, name string"
    )
    assignments = {"name": source_col("name")}
    assert collect_sorted(apply_updates(target, source_df, "id", assignments)) == [
        (1, None, "x"),
        (2, "b", "y"),
    ]
    updated_df = apply_updates(target, source_df, "id", assignments, col("tag") == "y")
    assert collect_sorted(updated_df) == [(1, "a", "x"), (2, "b", "y")]


@pytest.mark.parametrize("key", [1, 7])
def test_merge_rejects_duplicate_source_keys_whether_matched_or_not(spark, target, key):
    source_df = spark.createDataFrame([(key, "b"), (key, "b")], "id int, name string")
    with pytest.raises(Exception, match=f"{DUPLICATE_KEY_ERROR}{key}"):
        rows_to_insert(target, source_df, "id").collect()
    with pytest.raises(Exception, match=f"{DUPLICATE_KEY_ERROR}{key}"):
        apply_updates(target, source_df, "id", {"name": source_col("name")}).collect()
