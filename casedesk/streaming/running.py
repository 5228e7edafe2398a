"""Helpers for starting streaming queries, and exactly-once micro-batch sinks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc, lit, rank
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casedesk.sources.files import stored_bytes
from casedesk.sources.stored import StoredTable

STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# At this batch interval, a table is compacted if it has grown by at least the factor below.
BATCHES_BEFORE_FOLDING = 32
COMPACTION_GROWTH_FACTOR = 1.25

# Force compaction at this batch count to limit the number of directories that readers scan.
MAX_BATCHES = 1024


@dataclass(frozen=True)
class StreamSetup:
    """Configuration for a streaming job.

    Attributes:
        folder: the job's dedicated directory on shared storage.
        interval: the processing-time trigger interval, such as '1 minute'. If None, the job
            processes all available data and stops.
        state_partitions: the number of state store partitions, fixed at the first start. If
            None, defaults to the session's number of shuffle partitions.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a `read` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


class UpsertTable:
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same key.

    Each batch writes only the keys it changed. Reads return the latest batch for each key.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema_ddl: str
    ):
        self.stored = StoredTable(spark, path, f"{schema_ddl}, batch_id bigint")
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self._newest().drop("batch_id")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows for the keys that changed in a micro-batch."""
        versioned_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        append_batch(self.stored, versioned_df, batch_id, self._newest)

    def _newest(self) -> DataFrame:
        batch_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return (
            self.stored.read()
            .withColumn("age", batch_rank)
            .filter(col("age") == 1)
            .drop("age")
        )


def batch_step(batch_id: int) -> str:
    """Return the step name that identifies a micro-batch's write to a table."""
    return f"batch-{batch_id}"


def append_batch(
    table: StoredTable,
    batch_df: DataFrame,
    batch_id: int,
    read_compacted: Callable[[], DataFrame],
) -> None:
    """Append a micro-batch and periodically compact the table to the result of `read_compacted`.

    Compaction scans the whole table, so it is deferred until growth justifies the cost.
    """
    table.append(batch_df, batch_step(batch_id))
    base_dir, *batch_dirs = table.folders()
    if not batch_dirs or len(batch_dirs) % BATCHES_BEFORE_FOLDING:
        return
    growth = stored_bytes(table.read()) / stored_bytes(
        table.spark.read.parquet(base_dir)
    )
    if growth >= COMPACTION_GROWTH_FACTOR or len(batch_dirs) >= MAX_BATCHES:
        table.replace(read_compacted(), f"fold-{batch_id}")


def start(
    spark: SparkSession, writer: DataStreamWriter, setup: StreamSetup
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the job's directory."""
    options = dict(STATE_OPTIONS)
    if setup.state_partitions:
        options["spark.sql.shuffle.partitions"] = str(setup.state_partitions)
    trigger = (
        {"processingTime": setup.interval} if setup.interval else {"availableNow": True}
    )
    # A query copies the session config at startup, so the original values can be restored after.
    with _session_options(spark, options):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{setup.folder}/checkpoint"
        )


def start_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    table: StoredTable,
    store: Callable[[DataFrame, int], None],
    setup: StreamSetup,
) -> StreamingQuery:
    """Start a query that calls `store` for each micro-batch not yet committed to `table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_step(batch_id)):
            # Spark replays an interrupted batch and commits its state only if the batch executes.
            batch_df.write.format("noop").mode("append").save()
        else:
            store(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, setup)


def deduplicate_in_update_mode(
    df: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Emit each distinct row, or one row per `key`, in its first micro-batch (update mode).

    `dropDuplicates` would shuffle all duplicates of a row to one task. Partial aggregation merges
    them before the shuffle, and a row is new if all its occurrences share one batch timestamp.
    """
    key = key or df.columns
    non_key_aggs = [F.min(name).alias(name) for name in df.columns if name not in key]
    aggregated_df = (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_new"), *non_key_aggs
        )
    )
    return aggregated_df.filter("_new").drop("_new")


@contextmanager
def _session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
