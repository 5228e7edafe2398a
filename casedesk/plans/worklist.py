"""Plans that build and review the worklist, which has one row per case needing analyst action."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, lit, lower, when

from casedesk.functions import filled, is_true
from casedesk.functions.names import upper_trim
from casedesk.functions.times import clock_text, day_of, stamp_text, to_local
from casedesk.plans.assignment import NEW, REDISTRIBUTED, RETURNING
from casedesk.plans.cases import asks_for_transfer, deduplicate_cases, with_complement
from casedesk.plans.facts import DISPLAY_COLUMNS, open_cases_with
from casedesk.plans.roster import ACTIVE, current_roster
from casedesk.plans.steps import (
    REGULATOR,
    is_regulated,
    with_agent,
    with_type_and_process,
)
from casedesk.sources.desk import Desk

# Review note for a case reassigned to the focal analyst.
FOCAL_NOTE = "Coluna adaptada para analista focal de direcionamento."

# Review note template for a phase change.
CHANGE_NOTE = "FASE_REVISADA: {old} -> {new}"

WORKLIST_COLUMNS = (
    "case_id",
    "process_id",
    "process_name",
    "complement_name",
    "customer_code",
    "customer_name",
    "opened_at",
    "due_at",
    "agent_id",
    "agent_name",
    "description",
    "started_at",
    "activity_due_at",
    "updated_at",
)


def worklist(desk: Desk, *fact_names: str) -> DataFrame:
    """Return each open, anchored, in-scope case with its anchor and one open department step.

    The process columns come from the step and can differ from the case's own. The result also
    includes `fact_names`. Downstream plans select what they need and Spark prunes other columns.
    """
    shown_step = col("shown_step")
    is_excluded = col("case_id").isin(list(desk.settings.excluded_case_ids))
    cases = open_cases_with(desk, "shown_step", *fact_names).filter(
        shown_step.isNotNull() & ~is_excluded
    )
    anchors = desk.anchors.select(
        "case_id", "analyst", "phase", "reason", "assigned_at"
    )
    anchored_cases = cases.select(
        *(
            "case_id",
            "complement_id",
            "customer_code",
            "customer_name",
            "opened_at",
            "due_at",
        ),
        "asks_for_transfer",
        *fact_names,
        *(shown_step[name].alias(name) for name in DISPLAY_COLUMNS if name != "due_at"),
        shown_step["due_at"].alias("activity_due_at"),
    ).join(anchors, "case_id")
    return with_complement(desk, with_agent(desk, anchored_cases, "agent_name"))


def open_worklist(desk: Desk) -> DataFrame:
    """Return the worklist with only its user-facing columns."""
    return worklist(desk).select(*WORKLIST_COLUMNS)


def focal_override(desk: Desk) -> DataFrame:
    """Reassign regulated cases that request a transfer to the focal analyst, if active."""
    steps = with_type_and_process(desk, desk.activities, is_regulated())
    regulated_ids = steps.filter("regulated").select("case_id").distinct()
    cases = deduplicate_cases(desk.cases.filter(asks_for_transfer())).join(
        regulated_ids, "case_id"
    )
    reassigned = cases.select(
        "case_id",
        _focal_analyst(desk).alias("analyst"),
        lit(FOCAL_NOTE).alias("review_note"),
    )
    return reassigned.filter(col("analyst").isNotNull())


def reviewed_worklist(desk: Desk) -> DataFrame:
    """Apply the review rules to `analyst` and `phase`, recording changes in `review_note`.

    A focal case (`is_focal`) goes to the focal analyst as NEW. Any other case is RETURNING if its
    analyst has finished work on it (`own_history`) or is its step's agent, unless REDISTRIBUTED.
    """
    analyst = col("analyst")
    phase = col("phase")
    is_focal = col("is_focal")
    is_focal_eligible = col("asks_for_transfer") & col("regulated")
    flagged_cases = (
        worklist(desk, "regulated", "finishers")
        .withColumn("focal_analyst", when(is_focal_eligible, _focal_analyst(desk)))
        .withColumns(
            {
                "is_focal": col("focal_analyst").isNotNull(),
                "own_history": is_true(
                    array_contains("finishers", upper_trim(analyst))
                ),
            }
        )
    )
    is_step_agent = _normalize_or_empty("agent_name") == _normalize_or_empty("analyst")
    old_phase = coalesce(phase, lit(NEW))
    new_phase = (
        when(is_focal, NEW)
        .when(
            (old_phase != REDISTRIBUTED) & (col("own_history") | is_step_agent),
            RETURNING,
        )
        .otherwise(old_phase)
    )
    change = filled(CHANGE_NOTE, old=old_phase, new=new_phase)
    note = when(is_focal, FOCAL_NOTE).when(
        analyst.isNotNull() & (new_phase != old_phase), change
    )
    return flagged_cases.withColumns(
        {
            "analyst": coalesce("focal_analyst", analyst),
            "phase": new_phase,
            "review_note": note,
        }
    ).drop("asks_for_transfer", "regulated", "finishers", "focal_analyst")


def phase_review(desk: Desk) -> DataFrame:
    """Return the review outcome for each worklist case."""
    return reviewed_worklist(desk).select(
        "case_id", "analyst", "own_history", "phase", "review_note"
    )


def schedule_columns() -> dict[str, Column]:
    """Return the worklist's date and time columns, formatted for reports."""
    return {
        "opened_on": day_of("opened_at"),
        "due_on": day_of("due_at"),
        "due_time": filled(" {time}", time=clock_text("due_at")),
        "started_on": day_of("started_at"),
        "start_time": clock_text("started_at"),
        "activity_due_on": day_of("activity_due_at"),
        "activity_due_time": clock_text("activity_due_at"),
    }


def stamp_columns(time_zone: str) -> dict[str, Column]:
    """Return the worklist's assignment and last update timestamps as local time strings."""
    updated_at = coalesce("updated_at", day_of("started_at").cast("timestamp_ntz"))
    assigned_at = coalesce("assigned_at", updated_at)
    return {
        "robot_stamp": stamp_text(to_local(assigned_at, time_zone), with_seconds=True),
        "status_stamp": stamp_text(to_local(updated_at, time_zone), with_seconds=True),
    }


def local_stamps(desk: Desk) -> DataFrame:
    """Return the local assignment and last update timestamps for each worklist case."""
    timestamp_cols = stamp_columns(desk.settings.zone)
    return worklist(desk).withColumns(timestamp_cols).select("case_id", *timestamp_cols)


def _focal_analyst(desk: Desk) -> Column:
    """Return the focal analyst's roster name, or null unless active in a regulator route group."""
    name = lit(desk.settings.focal_analyst).cast("string")
    active_entries = current_roster(desk, ACTIVE).filter(
        (upper_trim("analyst") == upper_trim(name))
        & lower("route_group").contains(REGULATOR)
    )
    return active_entries.agg(F.min("analyst")).scalar()


def _normalize_or_empty(col_name: str) -> Column:
    return coalesce(upper_trim(col_name), lit(""))
