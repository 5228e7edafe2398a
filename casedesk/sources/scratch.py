"""Materialization of intermediate DataFrames to storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casedesk.sources.files import remove_folder

# Makes Spark delete a query's shuffle files when it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A location that nothing has used yet, under `spark.checkpoint.dir`."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/casedesk-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    Unlike a checkpoint, the result supports column pruning and has size statistics.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like `materialize` whose output is deleted when the context exits.

    A multi-step job then retains only the data it passes directly to `materialize`.
    """
    scratch_dir = scratch_folder(spark, label)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
        remove_folder(spark, scratch_dir)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casedesk-"))
    return sc.getCheckpointDir()
