"""Assignment job: assign each queued case to an analyst and record it in the anchors table."""

from pyspark.sql import DataFrame

from casedesk.functions.names import upper_trim
from casedesk.jobs.run import Run
from casedesk.operators.lookups import hint_shuffle_join
from casedesk.operators.merging import source_col
from casedesk.plans import assignment
from casedesk.plans.routing import department_queue

INSERTING_STAGES = {
    "return": assignment.returns_to_finisher,
    "owner": assignment.stays_with_owner,
    "new": assignment.deals_by_load,
}
REASSIGNMENT_COLUMNS = (
    "analyst",
    "route_group",
    "phase",
    "origin",
    "updated_at",
    "reason",
)


def assign(run: Run) -> None:
    """Run the four stages in order. Each reads the anchors written by the previous stage."""
    run_insert_stages(run)
    redistribute(run)


def run_insert_stages(run: Run, last_stage: str = "new") -> DataFrame:
    """Run the anchor insert stages through `last_stage` and return the rows that stage inserted."""
    stages = list(INSERTING_STAGES)
    queue_df = department_queue(run.desk())
    with_finisher_df = queue_df.join(
        hint_shuffle_join(run.handling.select("case_id", "finisher_id")), "case_id"
    )
    for stage in stages[: stages.index(last_stage) + 1]:
        cases_df = with_finisher_df if stage == "return" else queue_df
        run.insert_anchors(stage, INSERTING_STAGES[stage](run.desk(), cases_df))
    return run.anchors.read_step(run.step(last_stage))


def redistribute(run: Run) -> DataFrame:
    """Reassign the cases of leaving analysts, then return the logged reassignments."""
    desk, step = run.desk(), run.step("redistribute")
    run.moves.append(
        assignment.redistribute_leaver_cases(desk, department_queue(desk)), step
    )
    moves_df = run.moves.read_step(step)
    same_analyst = upper_trim("analyst").eqNullSafe(upper_trim(source_col("analyst")))
    same_group = upper_trim("route_group").eqNullSafe(
        upper_trim(source_col("route_group"))
    )
    update_exprs = {column: source_col(column) for column in REASSIGNMENT_COLUMNS}
    run.update_anchors(
        "redistribute", moves_df, update_exprs, ~(same_analyst & same_group)
    )
    return moves_df
