"""Streaming sources for input tables, read from a landing directory or replayed from storage."""

import math

from pyspark.sql import DataFrame, SparkSession

from casedesk.sources.desk import table_path
from casedesk.sources.schemas import SCHEMAS
from casedesk.sources.stored import StoredTable

# Approximate micro-batch count for a replay, and a per-batch file limit that takes precedence.
REPLAY_BATCHES = 3
REPLAY_BATCH_FILES = 5000


def read_landing_stream(
    spark: SparkSession, table: str, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark silently skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(landing_dir)


def replayed(
    spark: SparkSession,
    folder: str,
    table: str,
    job_folder: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    The first run stages the rows, unchanged and in order, under `job_folder` in enough files for
    `num_batches`. Restarts reuse them. To stream a directory in place, use `read_landing_stream`.
    """
    staging_table = StoredTable(spark, f"{job_folder}/input/{table}", SCHEMAS[table])
    if not staging_table.exists():
        df = spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))
        staging_table.replace(
            df, "replay", maxRecordsPerFile=math.ceil(df.count() / num_batches)
        )
    (landing_dir,) = staging_table.folders()
    files_per_batch = round(len(staging_table.read().inputFiles()) / num_batches)
    return read_landing_stream(
        spark, table, landing_dir, min(max(files_per_batch, 1), REPLAY_BATCH_FILES)
    )
