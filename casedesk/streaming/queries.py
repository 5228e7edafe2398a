"""Entry points that run the streaming jobs as backfills over a directory of input tables.

Each replays the stored rows in micro-batches, persists its state in `job_folder` and returns its
final table. Rerunning with the same `job_folder` resumes from the checkpoint. If `job_folder` is
omitted, the job starts with empty state in a new directory under `spark.checkpoint.dir`.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casedesk.settings import DEFAULTS, Settings
from casedesk.sources.desk import Desk
from casedesk.sources.files import stored_bytes
from casedesk.sources.scratch import scratch_folder
from casedesk.sources.streams import replayed
from casedesk.streaming.calls import track_call_bursts
from casedesk.streaming.cases import deal_arriving_cases, keep_deadline_card
from casedesk.streaming.running import StreamJob, StreamSetup
from casedesk.streaming.steps import (
    count_hourly_closures,
    raise_late_alerts,
    track_case_state,
)

# Minimum input size per state partition, since each partition writes a few files per micro-batch.
INPUT_BYTES_PER_PARTITION = 1024 * 1024


def stream_case_state(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    job_folder: str | None = None,
) -> DataFrame:
    """Return each case's current step, last finish time and last update time."""
    return _backfill(
        track_case_state, ["wf_activities"], spark, folder, settings, job_folder
    )


def stream_hourly_closures(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    job_folder: str | None = None,
) -> DataFrame:
    """Count finished and late steps per hour and work group."""
    return _backfill(
        count_hourly_closures, ["wf_activities"], spark, folder, settings, job_folder
    )


def stream_late_alerts(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    job_folder: str | None = None,
) -> DataFrame:
    """Return one alert for each step finished after its case's deadline."""
    tables = ["wf_cases", "wf_activities"]
    return _backfill(raise_late_alerts, tables, spark, folder, settings, job_folder)


def stream_assign_cases(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    job_folder: str | None = None,
) -> DataFrame:
    """Assign queued cases round-robin in arrival order."""
    return _backfill(
        deal_arriving_cases, ["wf_cases"], spark, folder, settings, job_folder
    )


def stream_deadline_card(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    job_folder: str | None = None,
) -> DataFrame:
    """Count all open cases per report group and deadline bucket."""
    return _backfill(
        keep_deadline_card, ["wf_cases"], spark, folder, settings, job_folder
    )


def stream_call_bursts(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    job_folder: str | None = None,
) -> DataFrame:
    """Sessionize each customer's calls into bursts."""

    def start_job(_: Desk, requests: DataFrame, setup: StreamSetup) -> StreamJob:
        return track_call_bursts(requests, setup)

    return _backfill(start_job, ["crm_requests"], spark, folder, settings, job_folder)


def _backfill(
    start_job: Callable[..., StreamJob],
    tables: list[str],
    spark: SparkSession,
    folder: str,
    settings: Settings,
    job_folder: str | None,
) -> DataFrame:
    desk = Desk.from_folder(spark, folder, settings)
    job_folder = job_folder or scratch_folder(spark, "backfill")
    streams = [replayed(spark, folder, table, job_folder) for table in tables]
    num_partitions = _state_partitions(spark, stored_bytes(desk.table(tables[-1])))
    return start_job(
        desk, *streams, StreamSetup(job_folder, state_partitions=num_partitions)
    ).result()


def _state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Choose enough partitions to use all cores, then scale with the square root of input size.

    Each stateful task returns a metric for every partition of every state store, so a batch's task
    results grow quadratically with the partition count. The state itself spills to disk.
    """
    max_by_size = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, math.isqrt(max_by_size)
    )
    return min(
        target_partitions,
        max_by_size,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
