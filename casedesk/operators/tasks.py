"""Repartitioning that keeps partition size constant as the input grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Session config key and default for the target number of rows a task sorts or groups.
ROWS_PER_TASK = "spark.casedesk.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated row count `n_rows`.

    Spark sizes partitions by compressed bytes, which puts millions of narrow rows in each. Every
    window and aggregation on these keys then holds another copy of them in memory.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    n_partitions = max(
        math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions, *keys)
