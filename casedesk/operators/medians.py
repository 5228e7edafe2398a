"""Exact medians by selection. Spark's built-in median holds all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column, output_col: str
) -> DataFrame:
    """Compute the median of each group's non-null values. Keys must not be null.

    `bucket` bins the values into narrow ranges and must be non-decreasing in the value. A histogram
    locates the buckets that contain the middle ranks, and only their values are sorted.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .count()
        .withColumn("band", bucket)
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        counts.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "total": F.sum("count").over(group_window),
                "below": F.sum("count").over(group_window.orderBy("band"))
                - col("count"),
            }
        )
        .filter(_contains_median())
        .drop("count")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    middle_values = (
        counts.join(median_buckets, [*keys, "band"])
        .withColumn("below", col("below") + running_count - col("count"))
        .filter(_contains_median())
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))


def _contains_median() -> Column:
    """Return whether at most half of the values are below a row and at most half are above it."""
    count_above = col("total") - col("below") - col("count")
    return 2 * greatest("below", count_above) <= col("total")
