"""Streaming job that sessionizes call-centre requests into bursts of calls per customer."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from casedesk.functions.names import known_customer_key
from casedesk.functions.times import is_set, time_bucket
from casedesk.sources.stored import StoredTable
from casedesk.streaming.running import (
    StreamJob,
    StreamSetup,
    append_batch,
    deduplicate_in_update_mode,
    start_foreach_batch,
)

BURST_GAP = timedelta(hours=72)
BURST_SCHEMA = "customer_key string, first_call_at timestamp_ntz, last_call_at timestamp_ntz, calls bigint"


def track_call_bursts(
    requests: DataFrame, setup: StreamSetup, gap: timedelta = BURST_GAP
) -> StreamJob:
    """Sessionize each customer's calls into bursts, with consecutive calls at most `gap` apart.

    Each micro-batch appends the bursts for its new calls without reading earlier ones. Stored
    bursts within `gap` of each other merge on read or compaction, so a late call can bridge two.
    """
    calls = deduplicate_in_update_mode(
        requests.filter(is_set("opened_at"))
        .withColumn("customer_key", known_customer_key("customer_code"))
        .select("customer_key", "request_id", "opened_at")
        .dropna(subset=["customer_key"])
    )
    table = StoredTable(requests.sparkSession, f"{setup.folder}/table", BURST_SCHEMA)

    def read_bursts() -> DataFrame:
        return _merge_bursts(table.read(), gap)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            table,
            _merge_bursts(_preaggregate_calls(batch_df, gap), gap),
            batch_id,
            read_bursts,
        )

    return StreamJob(
        start_foreach_batch(calls, "update", table, process_batch, setup), read_bursts
    )


def _preaggregate_calls(calls: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate calls per customer and `gap`-sized time bucket, as they always share a burst."""
    bucket = time_bucket("opened_at", int(gap.total_seconds())).alias("stretch")
    partial_bursts = calls.groupBy("customer_key", bucket).agg(
        F.min("opened_at").alias("first_call_at"),
        F.max("opened_at").alias("last_call_at"),
        count("*").alias("calls"),
    )
    return partial_bursts.drop("stretch")


def _merge_bursts(partial_bursts: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("customer_key").orderBy("first_call_at")
    prev_max_end = F.max("last_call_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_bursts.withColumn(
        "after_gap", col("first_call_at") > prev_max_end + gap
    )
    numbered = flagged.withColumn("burst", count_if("after_gap").over(window))
    bursts = numbered.groupBy("customer_key", "burst").agg(
        F.min("first_call_at").alias("first_call_at"),
        F.max("last_call_at").alias("last_call_at"),
        F.sum("calls").alias("calls"),
    )
    return bursts.drop("burst")
