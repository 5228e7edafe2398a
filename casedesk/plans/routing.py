"""Routing of cases to analyst groups, and the queue of unassigned cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from casedesk.functions.names import fold
from casedesk.operators.lookups import broadcast_if_small, hint_shuffle_join
from casedesk.operators.numbering import add_row_number_by_id
from casedesk.plans.cases import deduplicate_cases, with_complement
from casedesk.plans.facts import open_cases_with
from casedesk.plans.steps import in_department, with_type_and_process
from casedesk.sources.desk import Desk

QUEUE_FACTS = ("current_step", "routed_by")


def with_route(desk: Desk, cases: DataFrame) -> DataFrame:
    """Add `route_group` and `route_key` to cases with a `process_name` and `complement_id`."""
    route_flags = desk.processes.groupBy("process_name").agg(
        bool_or("own_route").alias("own")
    )
    joined = with_complement(desk, cases).join(
        broadcast_if_small(route_flags, desk.processes), "process_name", "left"
    )
    group = when(col("own"), col("process_name")).otherwise(col("complement_name"))
    return joined.withColumns({"route_group": group, "route_key": fold(group)})


def route_cases(desk: Desk) -> DataFrame:
    """Return the route of each case in the cases table that has ever reached the department."""
    steps = with_type_and_process(desk, desk.activities, "work_group", "process_name")
    # Wrap the name in a struct so that nulls sort first instead of being ignored by min().
    min_process_name = F.min(struct("process_name"))["process_name"].alias(
        "process_name"
    )
    case_processes = (
        steps.filter(in_department(desk)).groupBy("case_id").agg(min_process_name)
    )
    cases = deduplicate_cases(desk.cases, "complement_id").join(
        case_processes, "case_id"
    )
    return with_route(desk, cases).select("case_id", "route_group", "route_key")


def is_in_department_queue(desk: Desk) -> Column:
    """Return whether a case's `current_step` belongs to the department."""
    return col("current_step.work_group") == desk.settings.department


def with_route_from_facts(desk: Desk, cases: DataFrame) -> DataFrame:
    """Add the route columns to cases with a `complement_id` and the `routed_by` fact."""
    return with_route(desk, cases.select("*", "routed_by.process_name")).select(
        *cases.columns, "route_group", "route_key"
    )


def department_queue(desk: Desk) -> DataFrame:
    """Return the open cases currently in the department, with their route and current agent."""
    cases = (
        with_route_from_facts(desk, open_cases_with(desk, *QUEUE_FACTS))
        if desk.facts is None
        else desk.facts
    )
    return cases.filter(is_in_department_queue(desk)).select(
        "case_id", "route_group", "route_key", "current_step.agent_id"
    )


def filter_unanchored_cases(desk: Desk, queue: DataFrame) -> DataFrame:
    """Return queued cases that have a route but no assignment in `desk.anchors`."""
    routed = queue.filter(col("route_group").isNotNull())
    return routed.join(
        hint_shuffle_join(desk.anchors.select("case_id")), "case_id", "left_anti"
    )


def with_queue_position(cases: DataFrame, group_col: str = "route_key") -> DataFrame:
    """Add `queue_pos`, the row number within each group ordered by `case_id`."""
    return add_row_number_by_id(cases, [group_col], "case_id", "queue_pos")


def waiting_cases(desk: Desk, queue: DataFrame | None = None) -> DataFrame:
    """Return the department's unassigned open cases, numbered within each route."""
    unassigned = filter_unanchored_cases(
        desk, department_queue(desk) if queue is None else queue
    )
    return with_queue_position(unassigned.select("case_id", "route_group", "route_key"))
