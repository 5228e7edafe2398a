"""Resample sources to target mixture weights by assigning each document a copy count.

A source's sampling rate is its target size divided by its actual size. Each document gets the
integer part of that rate, and the fractional part is its probability of one extra copy. Independent
sampling can miss the target widely when document sizes vary. Pivotal rounding (Deville and Tillé,
1998) instead randomly transfers expected word count between two documents with fractional rates
until one rate is an integer. Each node of a reduction tree thus ends with at most one fractional
rate, which is passed up to the next level. Every transfer preserves the source's expected total.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from casedesk.llm.frames import n_rows, nest_rows, use_small_batches
from casedesk.llm.words import utf8, word_boundaries
from casedesk.operators.lookups import join_skewed
from casedesk.sources.scratch import Store, materialize, workspace


def cycled_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by name with nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit(cycle), index % len(cycle)).alias("weight")
    return docs.select("source").distinct().select("source", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Compute document copy counts so that each `source` is sampled in proportion to its `weight`.

    The overall target is `budget` times the total word count. A source's target is capped at
    `max_copies` times its size, and the excess is redistributed by weight. Each source ends within
    half a document of its target, because the root of its reduction tree is rounded to the nearest
    integer. The output is deterministic for a given input and `seed`, regardless of partitioning.

    Returns `doc_id`, `source`, `size` (word count), `source_size`, `target`, `copies` and `taken`
    (word count across all copies); other columns are ignored. Null is treated as a regular source.
    Sources without a positive weight and documents without words get no copies. Rows with the same
    source and `doc_id`, including null, count as one document with their combined size.
    """
    if fan_in < 2:
        raise ValueError("A reduction tree needs a fan-in of at least 2.")
    use_small_batches(docs.sparkSession)
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    word_count = arrow_udf(_word_counts, "long")("text")
    with workspace(docs.sparkSession, "mixing") as store:
        sizes = docs.select(source_key, "doc_id", word_count.alias("size"))
        sizes = store(
            sizes.groupBy("origin", "doc_id").agg(F.sum("size").alias("size"))
        )
        sources = sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), n_rows()
        )
        weight_sums = weights.groupBy(source_key).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = store(
            _allocate_targets(
                sources.join(weight_sums, "origin", "left"), budget, max_copies
            )
        )

        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        joined = join_skewed(
            sizes, sources, "origin", "inner", source=sources, spread_by=["doc_id"]
        )
        max_docs = sources.agg(F.max("n_rows")).first()[0] or 0
        rounded = _round_rates(
            joined.withColumn("rate", rate), max_docs, fan_in, seed, store
        )
        copies = F.round("rate").cast("long")
        result = rounded.select(
            *("doc_id", "origin.source", "size", "source_size", "target"),
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )
        return materialize(result, "mix")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` according to its copy count in `plan`."""
    join_key = struct("doc_id", "source").alias("key")
    copy_counts = plan.filter(col("copies") > 0).select(join_key, "copies")
    rows = nest_rows(docs, key=join_key)
    copy_index = explode(sequence(lit(1), col("copies")))
    return rows.join(copy_counts, "key").select("row", copy_index).select("row.*")


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array([len(word_boundaries(text)[0]) for text in utf8(texts)], pa.int64())


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weighted water-filling, subject to each source's cap.

    Sources saturate in order of cap per unit weight. Assuming that any prefix of that order is
    saturated gives a candidate level (words per unit weight), and the true level is the maximum
    of these. The unpartitioned windows only process one row per source.
    """
    weight = greatest("weight", lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_copies)).otherwise(0.0)
    running_window = Window.orderBy(try_divide(cap, weight), "origin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum(cap).over(running_window) - cap
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    level = try_divide(
        F.sum("source_size").over(full_window) * budget - capped_words, remaining_weight
    )
    target = least(cap, weight * F.max("level").over(full_window))
    return (
        sources.withColumn("level", level)
        .withColumn("target", target)
        .drop("level", "weight")
    )


def _round_rates(
    rates: DataFrame, max_docs: int, fan_in: int, seed: int, store: Store
) -> DataFrame:
    """Round each `rate` to an integer, leaving at most one fractional rate per source."""
    is_fractional = col("rate") % 1 > 0
    rounded, level = rates.limit(0), 0
    while fan_in**level < max_docs:
        level += 1
        n_nodes = ceil(col("n_rows") / float(fan_in**level))
        seeded_hash = xxhash64("origin", "doc_id", lit(seed), lit(level))
        pending = rates.filter(is_fractional).withColumn("luck", seeded_hash)
        nodes = pending.groupBy("origin", pmod(xxhash64("luck"), n_nodes))
        rounded = rounded.union(rates.filter(~is_fractional))
        rates = store(nodes.applyInArrow(_round_node_rates, rates.schema.toNullable()))
    return rounded.union(rates)


def _round_node_rates(node: pa.Table) -> pa.Table:
    # Process the largest documents first, so the one left with a fractional rate tends to be small.
    node = node.sort_by([("size", "descending"), ("luck", "ascending")])
    probs, int_parts = np.modf(node["rate"].to_numpy())
    draws = node["luck"].to_numpy() / 2.0**64 + 0.5
    rates = int_parts + pivotal_rounding(
        probs.tolist(), node["size"].to_pylist(), draws.tolist()
    )
    return node.drop_columns(["rate", "luck"]).append_column("rate", pa.array(rates))


def pivotal_rounding(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but one probability to 0 or 1, preserving expectations and the weighted sum."""
    probs = list(probs)
    pivot = 0
    for i in range(1, len(probs)):
        pivot_mass = probs[pivot] * sizes[pivot]
        total_mass = pivot_mass + probs[i] * sizes[i]
        min_mass = max(0.0, total_mass - sizes[i])
        max_mass = min(sizes[pivot], total_mass)
        pivot_receives = draws[i] * (max_mass - min_mass) < pivot_mass - min_mass
        receiver, donor = (pivot, i) if pivot_receives else (i, pivot)
        if total_mass >= sizes[receiver]:
            probs[receiver], probs[donor] = 1.0, min(
                1.0, (total_mass - sizes[receiver]) / sizes[donor]
            )
            pivot = donor
        else:
            probs[receiver], probs[donor] = total_mass / sizes[receiver], 0.0
            pivot = receiver
    return probs
