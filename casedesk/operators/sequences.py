"""Skew-resistant lag, lead and running aggregates per key.

A plain window sends all rows of a key to one task, which is cheapest for regular keys.
A hot key is instead split into blocks of consecutive rows: windows run within each block, and only
one or two boundary rows per block are combined across blocks. Both paths give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from casedesk.operators.skew import rows_per_slice, split_by_hot_keys
from casedesk.operators.tasks import repartition_by_row_count

BLOCK = "_block"


@dataclass(frozen=True)
class Ordering:
    """Window operations per `keys` in ascending `order`; `blocked` means rows have block ids."""

    keys: Sequence[str]
    order: Sequence[str]
    blocked: bool

    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop exact duplicate rows, reusing the shuffle that the windows require."""
        return df if self.blocked else df.distinct()

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`, a struct of `columns` from the previous row; null in a key's first."""
        return self._with_neighbour(df, lag, lead, struct(*columns), "previous")

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `next`, a struct of `columns` from the next row; null in a key's last."""
        return self._with_neighbour(df, lead, lag, struct(*columns), "next")

    def with_seen(self, df: DataFrame, column: str) -> DataFrame:
        """Add `seen_count` and `seen_max`, a column's inclusive running non-null count and max."""
        window = self._inside()
        running = df.withColumns(
            {
                "seen_count": count(column).over(window),
                "seen_max": F.max(column).over(window),
            }
        )
        if not self.blocked:
            return running
        # A block's last row holds its totals. Aggregate the preceding blocks' totals on that row,
        # then propagate them to the rest of its block.
        is_last = col("_last")
        preceding_blocks = self._across(is_last).rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals = struct(
            F.sum("seen_count").over(preceding_blocks).alias("count"),
            F.max("seen_max").over(preceding_blocks).alias("max"),
        )
        with_carry = (
            running.withColumn("_last", lead(BLOCK).over(window).isNull())
            .withColumn("_carry", when(is_last, totals))
            .withColumn(
                "_carry", F.max("_carry").over(Window.partitionBy(*self.keys, BLOCK))
            )
        )
        return with_carry.withColumns(
            {
                "seen_count": col("seen_count") + zeroifnull("_carry.count"),
                "seen_max": greatest("seen_max", "_carry.max"),
            }
        ).drop("_last", "_carry")

    def _with_neighbour(
        self,
        df: DataFrame,
        offset_fn: Callable[..., Column],
        reverse_offset_fn: Callable[..., Column],
        values: Column,
        output_col: str,
    ) -> DataFrame:
        window = self._inside()
        shifted = df.withColumn(output_col, offset_fn(values).over(window))
        if not self.blocked:
            return shifted
        flagged = shifted.withColumn(
            "_edge", isnull(output_col) | reverse_offset_fn(BLOCK).over(window).isNull()
        )
        cross_block_value = offset_fn(values).over(self._across(col("_edge")))
        return flagged.withColumn(
            output_col, coalesce(output_col, cross_block_value)
        ).drop("_edge")

    def _inside(self) -> WindowSpec:
        partition_cols = [*self.keys, BLOCK] if self.blocked else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _across(self, is_boundary: Column) -> WindowSpec:
        """Build a window that partitions boundary rows by key, and other rows by key and block."""
        return Window.partitionBy(*self.keys, when(~is_boundary, col(BLOCK))).orderBy(
            *self.order
        )


def apply_ordered_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
    census: DataFrame,
) -> DataFrame:
    """Apply `transform` separately to regular keys and hot keys, and union the results.

    Hot keys are detected by counting the first key in `census`, whose total row count sets the
    number of partitions. Rows that tie on `order_by` must be exact duplicates, and `transform` must
    not depend on how many there are, since rows with hot keys are deduplicated.
    """
    regular_df, hot_df = split_by_hot_keys(df, keys[0], census)
    regular_df = repartition_by_row_count(regular_df, keys, census.count())
    blocked_df = _with_block(hot_df.distinct(), [*keys, *order_by])
    return transform(regular_df, Ordering(keys, order_by, blocked=False)).unionByName(
        transform(blocked_df, Ordering(keys, order_by, blocked=True)).drop(BLOCK)
    )


def _with_block(df: DataFrame, order_by: list[str]) -> DataFrame:
    # Range boundaries are fixed at shuffle time and the sort has no ties, so a retried task
    # assigns the same row ids.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    block_size = rows_per_slice(df.sparkSession)
    return sorted_df.withColumn(
        BLOCK, floor(monotonically_increasing_id() / block_size)
    )
