"""Helpers for operations with no public PySpark API: marker files and table size estimates.

File access uses the Hadoop FileSystem API, so it works on any storage that Spark supports.
"""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_marker(spark: SparkSession, location: str) -> str:
    """Read a marker file as text."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Atomically create a marker file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} has been written by someone else.")


def remove_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a scratch directory. Use only on directories the caller created."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.delete(path, True)


def stored_bytes(df: DataFrame) -> int:
    """Estimate size in bytes from plan statistics without running a job; very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
