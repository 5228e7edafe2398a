"""Assign row numbers within a group without sorting the whole group in one task.

Rows are numbered within id ranges, and each range is then offset by the row count of the
preceding ranges. The offsets are computed recursively in the same way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from casedesk.functions import ColumnOrName
from casedesk.operators.lookups import hint_shuffle_join
from casedesk.sources.scratch import materialize

# Ranges are defined by the high bits of the id. For any distribution of 64-bit ids, a window
# partition then holds at most 2**16 rows or 2**24 subtotals.
RANGE_SHIFTS = (40, 16)

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_BITS = 33


def add_row_number_by_id(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, equivalent to `row_number` over a unique integer id."""
    # Wrapping the keys in a struct makes the join null-safe, matching window semantics. Non-null
    # join keys also stop Spark adding filters, so rows and subtotals reuse the same input stages.
    ids = coalesce(col(id_col).cast("bigint"), lit(0))
    partition_cols = {"_key": struct(*keys)}
    partition_cols |= {f"_range{bits}": shiftright(ids, bits) for bits in RANGE_SHIFTS}
    with_offsets = _with_row_offset(
        df.withColumns({**partition_cols, "_rows": lit(1)}),
        list(partition_cols),
        id_col,
    )
    return with_offsets.select(*df.columns, (col("_before") + 1).alias(output_col))


def add_row_number_by_order(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number per non-null key, using any total order, including on strings.

    The ranges are the partitions of a global sort, which Spark balances by sampling. The sorted
    rows are materialized so that counting and numbering use the same ranges.
    """
    indexed = df.orderBy(key, *order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    indexed = materialize(indexed, "sorted").withColumn(
        "_range", shiftright("_place", ROW_BITS)
    )
    ranges = indexed.groupBy(key, "_range").agg(
        F.min("_place").alias("_first"), count("*").alias("_rows")
    )
    row_number = col("_before") + col("_place") - col("_first") + 1
    with_offsets = indexed.join(
        _with_row_offset(ranges, [key], "_range"), [key, "_range"]
    )
    return with_offsets.select(*df.columns, row_number.alias(output_col))


def _with_row_offset(
    df: DataFrame, partition_cols: list[str], order_by: str
) -> DataFrame:
    """Add `_before`, the sum of `_rows` over all preceding rows with the same key."""
    local_offset = F.sum("_rows").over(
        Window.partitionBy(*partition_cols).orderBy(order_by)
    ) - col("_rows")
    *outer_cols, innermost_col = partition_cols
    if not outer_cols:
        return df.withColumn("_before", local_offset)
    subtotals = df.groupBy(*partition_cols).agg(F.sum("_rows").alias("_rows"))
    offsets = _with_row_offset(subtotals, outer_cols, innermost_col).drop("_rows")
    return df.join(hint_shuffle_join(offsets), partition_cols).withColumn(
        "_before", col("_before") + local_offset
    )
