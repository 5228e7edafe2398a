"""Unions of overlapping intervals, defined by integer `start` and `end` columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)


def trim_overlaps(
    intervals: DataFrame, key: str, block_length: int | None
) -> DataFrame:
    """Trim each key's intervals to remove overlaps while preserving their coverage.

    Overlapping or adjacent intervals form one island, and `begins_stretch` flags its first row.
    If `block_length` is set, intervals are first split at its multiples. Blocks are then
    independent and have at most `block_length` rows each, however many intervals the key has.
    """
    partition_cols = [key]
    if block_length is None:
        segments = intervals.withColumn("continued", lit(False))
    else:
        segments = _split_into_blocks(intervals, key, block_length)
        partition_cols.append("block")
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = col("reach")
    is_after_gap = prev_max_end.isNull() | (col("start") > prev_max_end)
    return segments.withColumn("reach", F.max("end").over(preceding)).select(
        key,
        greatest("start", prev_max_end).alias("start"),
        greatest("end", prev_max_end).alias("end"),
        (is_after_gap & ~col("continued")).alias("begins_stretch"),
    )


def _split_into_blocks(intervals: DataFrame, key: str, length: int) -> DataFrame:
    # An interval ending on a boundary emits an empty segment in the next block to detect adjacency.
    blocks = sequence(floor(col("start") / length), floor(col("end") / length))
    block_start = col("block") * length
    segments = intervals.withColumn("block", explode(blocks)).select(
        key,
        "block",
        greatest("start", block_start).alias("start"),
        least("end", block_start + length).alias("end"),
        (col("start") < block_start).alias("continued"),
    )
    return segments.groupBy(key, "block", "start").agg(
        F.max("end").alias("end"), bool_or("continued").alias("continued")
    )
