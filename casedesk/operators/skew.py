"""Detect hot keys, which have too many rows for one task, and apply skew handling only to them.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never splits a window. These operators do not depend on it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Session config key and default for the row count above which a key is hot.
ROWS_PER_SLICE = "spark.casedesk.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000

MAX_HOT_KEYS = 10_000

# A single column, or a composite key in which only the first column may be null.
Key = str | Sequence[str]


def rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may have before it is split."""
    return int(spark.conf.get(ROWS_PER_SLICE, str(DEFAULT_ROWS_PER_SLICE)))


def find_hot_keys(df: DataFrame, key: str, row_weight: int = 1) -> DataFrame:
    """Return the keys that exceed `rows_per_slice`, with their salt bucket count in `slices`.

    Set `row_weight` to scale the counts when rows are about to become that many times wider.
    Only the top `MAX_HOT_KEYS` are returned, so the result is safe to broadcast. Any key beyond
    that limit holds less than 1 / `MAX_HOT_KEYS` of the rows and is processed without splitting.
    """
    counts = df.filter(col(key).isNotNull()).groupBy(key).count()
    return find_hot_keys_from_counts(counts, key, col("count") * row_weight)


def find_hot_keys_from_counts(counts: DataFrame, key: Key, n_rows: Column) -> DataFrame:
    """Like `find_hot_keys`, but for a table of precomputed row counts with one row per key."""
    keys = _key_columns(key)
    n_buckets = ceil(n_rows / rows_per_slice(counts.sparkSession))
    bucket_counts = counts.select(*keys, n_buckets.alias("slices"))
    return (
        bucket_counts.filter(col("slices") > 1)
        .orderBy(desc("slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def split_by_hot_keys(
    df: DataFrame, key: str, census: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys and rows with hot keys, using counts from `census`."""
    hot_keys = broadcast(find_hot_keys(census, key).select(key))
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: Key,
    how: str,
    hot_keys: DataFrame,
    spread_by: Sequence[str],
    widening: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner or left join `df` to `lookup`, salting the keys in `hot_keys`.

    A hash of `spread_by` sets each row's salt, and only the hot keys' lookup rows are replicated,
    once per salt. Null keys match nothing and are spread across partitions. Supports streaming.
    Set `widening` if the lookup widens rows, to prevent broadcasting and partition coalescing.
    If `may_broadcast` is false, both sides are shuffled regardless of Spark's size estimates.
    """
    keys = _key_columns(key)
    hot_keys = broadcast(hot_keys)
    n_buckets = coalesce("slices", lit(1))
    row_hash = xxhash64(*spread_by)
    salt = when(col(keys[0]).isNull(), row_hash).otherwise(pmod(row_hash, n_buckets))
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    salted = df.join(hot_keys, keys, "left").withColumn("_slice", salt).drop("slices")
    replicated = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_slice", all_salts)
        .drop("slices")
    )
    if widening:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = salted.repartition(n_partitions, *keys, "_slice")
    if widening or not may_broadcast:
        replicated = replicated.hint("merge")
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def join_totals(
    df: DataFrame,
    totals: DataFrame,
    key: Key,
    spread_by: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `df` to its materialized aggregate, using the latter's `n_rows` to detect hot keys."""
    hot_keys = find_hot_keys_from_counts(totals, key, col("n_rows"))
    lookup = totals.drop("n_rows")
    return join_salted(
        df, lookup, key, how, hot_keys, spread_by, may_broadcast=may_broadcast
    )


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
