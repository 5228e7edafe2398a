"""Streaming jobs over cases: round-robin assignment and the deadline card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from casedesk.functions.deadlines import CARD_METRICS, bucket_counts, deadline_bucket
from casedesk.plans.cases import is_open, with_process
from casedesk.plans.dealing import analyst_load, assign_round_robin
from casedesk.plans.facts import step_facts
from casedesk.plans.report import report_group
from casedesk.plans.roster import roster_lookup
from casedesk.plans.routing import (
    QUEUE_FACTS,
    with_queue_position,
    is_in_department_queue,
    with_route_from_facts,
)
from casedesk.sources.desk import Desk
from casedesk.sources.scratch import materialize, workspace
from casedesk.sources.stored import StoredTable
from casedesk.streaming.running import (
    StreamJob,
    StreamSetup,
    append_batch,
    batch_step,
    deduplicate_in_update_mode,
    start_foreach_batch,
)

ASSIGNMENT_SCHEMA = "case_id bigint, route_key string, turn bigint, analyst string"
TURN_SCHEMA = "route_key string, last_turn bigint"
CARD_SCHEMA = ", ".join(
    ["card_group string", *(f"{metric} bigint" for metric in CARD_METRICS)]
)


def deal_arriving_cases(desk: Desk, cases: DataFrame, setup: StreamSetup) -> StreamJob:
    """Assign queued cases round-robin on arrival, resuming from each route group's last turn.

    Analyst seats and eligible cases are snapshotted from the desk at startup, so a restart picks
    up refreshed tables. Keyed streaming state deduplicates cases, and each micro-batch persists
    the last turn per group, so no batch needs to read earlier assignments.
    """
    spark = desk.spark
    seats = materialize(
        analyst_load(desk).select("route_key", "seat_pos", "analyst"), "seats"
    )
    queue = step_facts(desk, QUEUE_FACTS).filter(is_in_department_queue(desk))
    unassigned = queue.join(desk.anchors, "case_id", "left_anti").select(
        "case_id", "routed_by"
    )
    table = StoredTable(spark, f"{setup.folder}/table", ASSIGNMENT_SCHEMA)
    turns_table = StoredTable(spark, f"{setup.folder}/turns", TURN_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = batch_step(batch_id)
        last_turns = turns_table.read()
        with workspace(spark, "batch") as materialize_temp:
            pending = materialize_temp(batch_df)
            append_batch(
                table,
                _assign_next_turns(desk, pending, last_turns, seats),
                batch_id,
                table.read,
            )
        turns = last_turns.union(table.read_step(step).select("route_key", "turn"))
        turns_table.replace(
            turns.groupBy("route_key").agg(F.max("last_turn").alias("last_turn")), step
        )

    open_cases = cases.filter(is_open()).select("case_id", "complement_id")
    eligible = with_route_from_facts(
        desk, open_cases.join(materialize(unassigned, "eligible"), "case_id")
    )
    assignable = eligible.join(roster_lookup(desk, seats), "route_key", "left_semi")
    new_cases = deduplicate_in_update_mode(
        assignable.select("case_id", "route_key"), key=["case_id"]
    )
    return StreamJob(
        start_foreach_batch(new_cases, "update", turns_table, process_batch, setup),
        table.read,
    )


def keep_deadline_card(desk: Desk, cases: DataFrame, setup: StreamSetup) -> StreamJob:
    """Publish open case counts per report group and deadline bucket after each micro-batch.

    Buckets are relative to `settings.now`; a card for a later time needs a new job directory.
    """
    table = StoredTable(desk.spark, f"{setup.folder}/table", CARD_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = (
            with_process(desk, batch_df, "process_name", "card_group")
            .groupBy(report_group().alias("card_group"))
            .agg(*bucket_counts(deadline_bucket("due_at", desk.settings.local_now)))
        )
        sum_exprs = [F.sum(metric).alias(metric) for metric in CARD_METRICS]
        card = (
            batch_counts.unionByName(table.read()).groupBy("card_group").agg(*sum_exprs)
        )
        table.replace(card, batch_step(batch_id))

    new_cases = deduplicate_in_update_mode(
        cases.filter(is_open()).select("case_id", "process_id", "due_at")
    )
    return StreamJob(
        start_foreach_batch(new_cases, "update", table, process_batch, setup),
        table.read,
    )


def _assign_next_turns(
    desk: Desk, pending: DataFrame, last_turns: DataFrame, seats: DataFrame
) -> DataFrame:
    queue = (
        with_queue_position(pending)
        .join(roster_lookup(desk, last_turns), "route_key", "left")
        .withColumn("turn", zeroifnull("last_turn") + col("queue_pos"))
    )
    assignments = assign_round_robin(desk, queue, seats, turn="turn")
    return assignments.select("case_id", "route_key", "turn", "seat.analyst")
