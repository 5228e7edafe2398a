"""Plans over steps (case activities): each case's current state and who last finished work on it.

Steps are skewed by case_id, as one long-running case can hold a large share of them. Every plan
therefore uses partial aggregation before the shuffle, or a join key with more than the case_id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, when

from casedesk.functions import ColumnOrName
from casedesk.functions.text import fingerprint, plain_note
from casedesk.functions.times import hours_between, is_set, is_unset
from casedesk.operators.lookups import broadcast_if_small, join_skewed
from casedesk.plans.cases import deduplicate_cases, open_label, with_process
from casedesk.sources.desk import Desk

# Description of the step that only opens a case.
OPENING = "ABERTURA"

# Lowercase substring that identifies the regulator's process and route group names.
REGULATOR = "nip"

# Sort key for open steps; the maximum is the case's current step.
CURRENT_STEP_COLUMNS = ("started_at", "type_id", "agent_id", "work_group")


def is_open_step() -> Column:
    """Check whether a step is open. A null `finished_at` counts as neither open nor finished."""
    return is_unset("finished_at")


def is_opening() -> Column:
    """Check whether a step is the opening step of its case."""
    return col("description") == OPENING


def is_work() -> Column:
    """Check whether a step is a work step: it has a description and is not the opening step."""
    return col("description") != OPENING


def is_finished_work() -> Column:
    """Check whether a step is a finished work step."""
    return is_work() & is_set("finished_at")


def has_duration() -> Column:
    """Check that a step's start and finish are both set and the finish is not before the start."""
    is_chronological = col("started_at") <= col("finished_at")
    return is_set("started_at") & is_set("finished_at") & is_chronological


def handling_hours() -> Column:
    """Return a step's duration in wall-clock hours, or null if it has no valid duration."""
    return when(has_duration(), hours_between("started_at", "finished_at"))


def in_department(desk: Desk) -> Column:
    """Check whether a row's `work_group` is the configured department."""
    return col("work_group") == desk.settings.department


def is_regulated() -> Column:
    """Check whether `process_name` is a regulator process, aliased as `regulated`."""
    return lower("process_name").contains(REGULATOR).alias("regulated")


def with_type(desk: Desk, steps: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Left join activity type columns onto steps. Expressions are evaluated once per type."""
    lookup = desk.activity_types.select("type_id", *columns)
    return steps.join(
        broadcast_if_small(lookup, desk.activity_types), "type_id", "left"
    )


def with_type_and_process(
    desk: Desk, steps: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Like `with_type`, but `columns` can also reference the activity type's process."""
    types = with_process(
        desk, desk.activity_types, "process_name", "in_scope", "card_group"
    )
    lookup = types.select("type_id", *columns)
    return steps.join(
        broadcast_if_small(lookup, desk.activity_types, desk.processes),
        "type_id",
        "left",
    )


def with_agent(desk: Desk, steps: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Left join agent columns onto steps. Expressions are evaluated once per agent."""
    lookup = desk.agents.select("agent_id", *columns)
    return steps.join(broadcast_if_small(lookup, desk.agents), "agent_id", "left")


def hash_long_notes(steps: DataFrame) -> DataFrame:
    """Replace long closing notes with a hash, preserving which rows are duplicates."""
    return steps.withColumn("closing_note", fingerprint("closing_note"))


def deduplicate_steps(steps: DataFrame) -> DataFrame:
    """Remove exact duplicate steps, then drop `closing_note`."""
    return hash_long_notes(steps).distinct().drop("closing_note")


def is_current_step_candidate() -> Column:
    """Check whether a step is open and has a `work_group`."""
    return is_open_step() & col("work_group").isNotNull()


def latest_open_step() -> Column:
    """Aggregate a case's steps to its current step, or null if none. Requires `work_group`."""
    return F.max(when(is_current_step_candidate(), struct(*CURRENT_STEP_COLUMNS)))


def pick_finisher(is_candidate: Column) -> Column:
    """Aggregate candidates tied on finish time, picking the highest `type_id`, then `agent_id`."""
    return F.max(when(is_candidate, struct("type_id", "agent_id")))


def current_activity(desk: Desk) -> DataFrame:
    """Return each case's latest open step in any work group, with its agent."""
    open_steps = with_type(desk, desk.activities.filter(is_open_step()), "work_group")
    grouped = open_steps.filter(col("work_group").isNotNull()).groupBy("case_id")
    current_steps = grouped.agg(latest_open_step().alias("step")).select(
        "case_id", "step.*"
    )
    return with_agent(desk, current_steps, "agent_name").select(
        "case_id", "type_id", "agent_id", "started_at", "work_group", "agent_name"
    )


def last_finisher(desk: Desk) -> DataFrame:
    """Return the agent who finished a step when the department last finished work on each case.

    Any step with that exact finish time and a known type and agent is a candidate. Ties are
    broken by highest `type_id`, then `agent_id`. Cases with no candidate are omitted.
    """
    work = with_type(desk, desk.activities.filter(is_finished_work()), "work_group")
    latest = (
        work.filter(in_department(desk)).groupBy("case_id").agg(F.max("finished_at"))
    )
    join_keys = ["case_id", "finished_at"]
    steps = desk.activities.filter(is_set("finished_at")).join(
        broadcast_if_small(desk.activity_types), "type_id", "left_semi"
    )
    finishers = (
        with_agent(
            desk,
            steps.join(latest.toDF(*join_keys), join_keys),
            lit(True).alias("known_agent"),
        )
        .groupBy(*join_keys)
        .agg(pick_finisher(col("known_agent"))["agent_id"].alias("agent_id"))
    )
    return finishers.join(broadcast_if_small(desk.agents), "agent_id").select(
        *join_keys, "agent_id", "agent_name"
    )


def activity_status(desk: Desk) -> DataFrame:
    """Return every step, including duplicates, with open/closed labels for it and its case."""
    step_cols = ["type_id", "agent_id", "started_at"]
    label = open_label("finished_at").alias("activity_label")
    steps = desk.activities.select("case_id", *step_cols, label)
    cases = deduplicate_cases(desk.cases, open_label("closed_at").alias("case_label"))
    labelled = join_skewed(
        steps, cases, "case_id", "left", source=desk.cases, spread_by=step_cols
    )
    return with_type(desk, labelled, "work_group").select(
        "case_id", *step_cols, "work_group", "activity_label", "case_label"
    )


def clean_closing_notes(desk: Desk) -> DataFrame:
    """Return every step with editor markup stripped from its closing note."""
    note = plain_note("closing_note").alias("note")
    return desk.activities.select("case_id", "type_id", "started_at", note)
