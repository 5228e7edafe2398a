"""Streaming jobs over case steps: case state, hourly closures and late alerts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from casedesk.functions.times import hour_of, if_set, is_set, seconds_between
from casedesk.operators.skew import (
    find_hot_keys_from_counts,
    find_hot_keys,
    join_salted,
)
from casedesk.plans.cases import is_uncancelled
from casedesk.plans.steps import hash_long_notes, latest_open_step, with_type
from casedesk.sources.desk import Desk
from casedesk.sources.files import exists
from casedesk.sources.scratch import materialize
from casedesk.sources.stored import StoredTable
from casedesk.streaming.running import (
    StreamJob,
    StreamSetup,
    UpsertTable,
    append_batch,
    deduplicate_in_update_mode,
    start,
    start_foreach_batch,
)

NO_GROUP = "SEM GRUPO"
CLOSURES_SCHEMA = (
    "hour_start timestamp_ntz, work_group string, closures bigint, late_steps bigint"
)
ALERT_SCHEMA = """
    case_id bigint, type_id bigint, finished_at timestamp_ntz, late_seconds bigint,
    work_group string, due_at timestamp_ntz
"""


def track_case_state(desk: Desk, steps: DataFrame, setup: StreamSetup) -> StreamJob:
    """Maintain each case's current step and its latest finish and update timestamps.

    All three are max aggregates, so out-of-order and duplicate events do not affect them.
    """
    latest_df = (
        with_type(desk, steps, "work_group")
        .groupBy("case_id")
        .agg(
            latest_open_step().alias("step"),
            F.max(if_set("finished_at")).alias("last_finished_at"),
            F.max("updated_at").alias("last_update"),
        )
    )
    state_df = latest_df.select(
        "case_id",
        "step.type_id",
        "step.agent_id",
        "step.started_at",
        "step.work_group",
        "last_finished_at",
        "last_update",
    )
    table = UpsertTable(
        desk.spark, f"{setup.folder}/table", ["case_id"], state_df.schema.toDDL()
    )
    return StreamJob(
        start_foreach_batch(state_df, "update", table.stored, table.upsert, setup),
        table.read,
    )


def count_hourly_closures(
    desk: Desk, steps: DataFrame, setup: StreamSetup
) -> StreamJob:
    """Count finished and late steps per hour and work group, deduplicating redelivered events.

    Each micro-batch writes partial counts for its new steps, which are summed on read.
    """
    table = StoredTable(desk.spark, f"{setup.folder}/table", CLOSURES_SCHEMA)

    def read_totals() -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("closures", "late_steps")]
        return table.read().groupBy("hour_start", "work_group").agg(*sums)

    def append_counts(batch_df: DataFrame, batch_id: int) -> None:
        grouped = with_type(desk, batch_df, "work_group").groupBy(
            hour_of("finished_at").alias("hour_start"),
            coalesce("work_group", lit(NO_GROUP)).alias("work_group"),
        )
        late_count = count_if(col("finished_at") > col("due_at")).alias("late_steps")
        append_batch(
            table,
            grouped.agg(count("*").alias("closures"), late_count),
            batch_id,
            read_totals,
        )

    finished_df = deduplicate_in_update_mode(
        hash_long_notes(steps.filter(is_set("finished_at")))
    )
    return StreamJob(
        start_foreach_batch(finished_df, "update", table, append_counts, setup),
        read_totals,
    )


def raise_late_alerts(
    desk: Desk, cases: DataFrame, steps: DataFrame, setup: StreamSetup
) -> StreamJob:
    """Append one alert per step finished after its case's deadline, regardless of arrival order.

    The stream-stream join is salted for the hot keys in the desk's stored steps at the first
    start, as state cannot move between salt buckets later. New hot keys are detected from the job's
    own alerts. From the next restart, their deadlines are broadcast and their steps skip that join.
    """
    spark = desk.spark
    alerts_dir = f"{setup.folder}/alerts"

    def read_alerts() -> DataFrame:
        if not exists(spark, alerts_dir):
            return spark.createDataFrame([], ALERT_SCHEMA).limit(0)
        return spark.read.schema(ALERT_SCHEMA).parquet(alerts_dir)

    salted_keys_table = StoredTable(spark, f"{setup.folder}/hot_cases")
    salted_keys_table.replace(find_hot_keys(desk.activities, "case_id"), "first-start")
    deadline_cols = ["case_id", "due_at"]
    finish_cols = ["type_id", "finished_at"]
    hot_deadlines_df = find_hot_keys_from_counts(
        read_alerts().groupBy(*deadline_cols).count(), deadline_cols, col("count")
    )
    hot_deadlines_df = broadcast(
        materialize(hot_deadlines_df.select(*deadline_cols), "hot-deadlines")
    )

    deadlines_df = _deduplicate_in_append_mode(
        cases.filter(is_uncancelled() & is_set("due_at")).select(*deadline_cols)
    )
    finished_df = _deduplicate_in_append_mode(
        steps.filter(is_set("finished_at")).select("case_id", *finish_cols)
    )
    enriched_df = finished_df.join(hot_deadlines_df, "case_id", "left")
    unmatched_df = enriched_df.filter(col("due_at").isNull()).drop("due_at")
    joined_df = join_salted(
        unmatched_df,
        deadlines_df,
        "case_id",
        "inner",
        salted_keys_table.read(),
        finish_cols,
    )
    late_df = joined_df.unionByName(enriched_df).filter(
        col("finished_at") > col("due_at")
    )

    late_seconds = seconds_between("due_at", "finished_at").alias("late_seconds")
    alerts_df = with_type(desk, late_df, "work_group").select(
        "case_id", *finish_cols, late_seconds, "work_group", "due_at"
    )
    query = start(
        spark, alerts_df.writeStream.format("parquet").option("path", alerts_dir), setup
    )
    return StreamJob(query, lambda: read_alerts().drop("due_at"))


def _deduplicate_in_append_mode(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns in append mode.

    `dropDuplicates` does no partial aggregation before its shuffle, so each Arrow batch is
    deduplicated first. This keeps a burst of redelivered events from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
