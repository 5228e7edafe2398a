"""Row selection: the top N rows per key and the latest snapshot of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casedesk.functions import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based rank in `rank_col`.

    Spark also applies the limit before the shuffle, so each task emits only a few rows per hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return top_rows.withColumn(rank_col, col(rank_col).cast("bigint"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. `order_by` must break any ties that affect the result."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_snapshot(snapshots: DataFrame, load_date_col: str) -> DataFrame:
    """Return the latest load from a table that stores a full snapshot per load."""
    return snapshots.filter(
        col(load_date_col) == snapshots.agg(F.max(load_date_col)).scalar()
    )
