"""Session helpers to exercise large-scale code paths on small data and record plans and metrics."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from casedesk.operators.skew import ROWS_PER_SLICE


def make_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled and a ten-row hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SLICE, "10")
    return session


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of each query run in the block."""
    plans: list[str] = []
    with _record_executions(spark) as (store, exec_ids):
        yield plans
    plans += [
        store.execution(exec_id).get().physicalPlanDescription() for exec_id in exec_ids
    ]


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the location of each Parquet scan planned in the block."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    scans: list[str] = []
    with recorded_plans(spark) as plans:
        yield scans
    for plan in plans:
        # AQE prints both the final and initial plans. Drop the final one to avoid double counting.
        plan = re.sub("(?s)== Final Plan ==.*?== Initial Plan ==", "", plan)
        locations = dict(
            re.findall(r"(?s)\((\d+)\) Scan parquet.*?Location: ([^\n]*)", plan)
        )
        scans += [
            locations[node_id]
            for node_id in re.findall(r"Scan parquet .*\((\d+)\)", plan)
        ]


@contextmanager
def recorded_broadcasts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the row count of each broadcast in the block."""
    row_counts: list[int] = []
    with _record_executions(spark) as (store, exec_ids):
        yield row_counts
    for exec_id in exec_ids:
        graph = store.planGraph(exec_id).makeDotFile(store.executionMetrics(exec_id))
        matches = re.findall(
            r"<b>BroadcastExchange</b>.*?number of output rows: ([\d,]+)", graph
        )
        row_counts += [int(count.replace(",", "")) for count in matches]


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the row count of each shuffle write in the block."""
    row_counts: list[int] = []
    with _record_executions(spark) as (store, exec_ids):
        yield row_counts
    for exec_id in exec_ids:
        graph = store.planGraph(exec_id).makeDotFile(store.executionMetrics(exec_id))
        matches = re.findall(r"shuffle records written: ([\d,]+)", graph)
        row_counts += [int(count.replace(",", "")) for count in matches]


@contextmanager
def _record_executions(spark: SparkSession) -> Iterator[tuple]:
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_exec_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    exec_ids: list[int] = []
    previous_exec_id = get_latest_exec_id()
    yield store, exec_ids
    exec_ids += range(previous_exec_id + 1, get_latest_exec_id() + 1)
