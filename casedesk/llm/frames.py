"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, explode, struct

from casedesk.operators.components import with_component
from casedesk.operators.skew import join_totals
from casedesk.sources.scratch import Store

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit.

    With Spark's 64 MB default, each core holds several off-heap copies of a batch that size.
    The config is not restored afterwards, because Spark only reads it when an action runs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def nondeterministic_arrow_udf(
    func: Callable, return_type: str, *columns: str
) -> Column:
    """Apply an Arrow UDF as nondeterministic, so Spark cannot re-evaluate it in a later filter."""
    return arrow_udf(func, return_type).asNondeterministic()(*columns)


def nest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with working `columns`."""
    return df.select(struct("*").alias("row"), *_named(columns))


def unnest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing any fields with the same name."""
    field_names = df.schema["row"].dataType.names
    row_columns = [
        columns.pop(name.lower(), col("row")[name]).alias(name) for name in field_names
    ]
    return df.select(*row_columns, *_named(columns))


def n_rows() -> Column:
    """Return the row count aggregate that `join_totals` expects."""
    return count("*").alias("n_rows")


def label_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Label each `node` with the minimum node ID in its connected component.

    `edges_df` is a materialized edge list with endpoint columns `a` and `b`.
    """
    nodes_df = edges_df.select(explode(array("a", "b")).alias("node")).distinct()
    members_df = store(with_component(nodes_df, edges_df))
    min_ids_df = store(
        members_df.groupBy("component").agg(
            F.min("node").alias("component_id"), n_rows()
        )
    )
    return join_totals(members_df, min_ids_df, "component", ["node"]).select(
        "node", "component_id"
    )


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
