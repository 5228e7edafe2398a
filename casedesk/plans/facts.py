"""Facts aggregated from steps, with one row per open case.

The facts are independent of the anchors, so a run computes them once, in two passes over the
steps, and its jobs share the materialized results. A standalone plan computes only the facts it
needs and reads only the relevant steps.
"""

from collections.abc import Callable, Collection
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from casedesk.functions.names import upper_trim
from casedesk.functions.times import if_set, is_set
from casedesk.operators.lookups import hint_shuffle_join
from casedesk.operators.skew import join_totals
from casedesk.plans.cases import asks_for_transfer, open_cases
from casedesk.plans.deadlines import (
    first_late_step,
    is_attributed_process,
    missed_deadline_date,
)
from casedesk.plans.history import handler_columns, latest_step
from casedesk.plans.roster import rostered_agents
from casedesk.plans.steps import (
    CURRENT_STEP_COLUMNS,
    is_current_step_candidate,
    pick_finisher,
    in_department,
    is_finished_work,
    is_open_step,
    is_opening,
    is_regulated,
    is_work,
    with_agent,
    with_type_and_process,
)
from casedesk.sources.desk import Desk

# Tie-breakers among a case's open steps in the same process. The highest-sorting step is shown.
STEP_TIE_BREAKS = (
    "started_at",
    "type_id",
    "agent_id",
    "due_at",
    "updated_at",
    "description",
    "closing_note",
)
DISPLAY_COLUMNS = (
    *STEP_TIE_BREAKS,
    "finished_at",
    "process_id",
    "process_name",
    "card_group",
)


class Fact(NamedTuple):
    """A per-case `aggregate` of `value` over the steps matching the `concerns` predicate."""

    concerns: Column
    value: Column
    aggregate: Callable[[Column], Column] = F.max


FACTS: dict[str, Callable[[Desk], Fact]] = {
    "current_step": lambda _: Fact(
        is_current_step_candidate(), struct(*CURRENT_STEP_COLUMNS)
    ),
    # Wrap the name in a struct so that nulls sort first instead of being ignored by min().
    "routed_by": lambda desk: Fact(in_department(desk), struct("process_name"), F.min),
    "shown_step": lambda desk: Fact(
        in_department(desk) & is_open_step() & col("in_scope"),
        struct("name_order", *DISPLAY_COLUMNS),
    ),
    "regulated": lambda _: Fact(col("regulated"), lit(True)),
    # The set size is bounded by the number of agents, regardless of the case's step count.
    "finishers": lambda desk: Fact(
        _is_finished_in_department(desk), col("agent_key"), collect_set
    ),
    "department_finish": lambda desk: Fact(
        _is_finished_in_department(desk), col("finished_at")
    ),
    "has_opening": lambda _: Fact(is_opening(), lit(True)),
    "last_update": lambda _: Fact(lit(True), col("updated_at")),
    "n_rows": lambda _: Fact(lit(True), lit(1), count),
}


def step_facts(desk: Desk, fact_names: Collection[str]) -> DataFrame:
    """Compute the named facts in one pass, for cases with a step matching any fact's predicate."""
    facts = {name: FACTS[name](desk) for name in fact_names}
    steps = _enrich_steps(desk, fact_names).filter(
        reduce(or_, (f.concerns for f in facts.values()))
    )
    return steps.groupBy("case_id").agg(
        *(
            f.aggregate(when(f.concerns, f.value)).alias(name)
            for name, f in facts.items()
        )
    )


def open_cases_with(desk: Desk, *fact_names: str) -> DataFrame:
    """Return deduplicated open cases with `asks_for_transfer` and at least the named facts added."""
    if desk.facts is not None:
        return desk.facts
    case_columns = desk.cases.drop("case_id").columns
    cases = open_cases(
        desk, *case_columns, asks_for_transfer().alias("asks_for_transfer")
    )
    return cases.join(
        hint_shuffle_join(step_facts(desk, fact_names)), "case_id", "left"
    )


def all_facts(desk: Desk) -> DataFrame:
    """Compute all facts for each open case (first pass)."""
    return open_cases_with(desk, *FACTS)


def handling(desk: Desk) -> DataFrame:
    """Compute `closer`, `closes`, `finisher_id` and `late_step` for open cases (second pass).

    Compares individual steps with the materialized facts. The join is salted using row counts from
    the first pass, so a long-running case with many steps is spread across tasks.
    """
    relevant_steps = desk.activities.filter(is_work() | is_set("finished_at"))
    steps = with_type_and_process(
        desk, relevant_steps, is_attributed_process(), lit(True).alias("known_type")
    )
    steps = with_agent(desk, steps, lit(True).alias("known_agent"))
    facts = desk.facts.select(
        "case_id", "n_rows", "department_finish", missed_deadline_date(desk)
    )
    salt_cols = ["type_id", "agent_id", "finished_at"]
    joined = join_totals(steps, facts, "case_id", salt_cols, may_broadcast=False)
    is_last_finish = col("known_type") & (
        col("finished_at") == col("department_finish")
    )
    return (
        joined.join(rostered_agents(desk), "agent_id", "left")
        .withColumn("closed_at", if_set("finished_at"))
        .groupBy("case_id", "name_key")
        .agg(
            latest_step().alias("step"),
            pick_finisher(is_last_finish & col("known_agent")).alias("finisher"),
            first_late_step().alias("late_step"),
        )
        .groupBy("case_id")
        .agg(
            *handler_columns(),
            F.max("finisher")["agent_id"].alias("finisher_id"),
            F.min("late_step").alias("late_step"),
        )
    )


def _is_finished_in_department(desk: Desk) -> Column:
    return in_department(desk) & is_finished_work()


def _enrich_steps(desk: Desk, fact_names: Collection[str]) -> DataFrame:
    """Join steps to the lookups the facts need. `name_order` ranks process names in reverse."""
    columns = [
        "work_group",
        "process_id",
        "process_name",
        "card_group",
        "in_scope",
        is_regulated(),
    ]
    if "shown_step" in fact_names:
        sorted_names = desk.processes.coalesce(1).agg(
            sort_array(collect_set("process_name"))
        )
        name_rank = array_position(sorted_names.scalar(), col("process_name"))
        columns.append((-zeroifnull(name_rank)).alias("name_order"))
    # Only open steps are shown. Null out other notes to keep long text out of the aggregation sort.
    note = when(is_open_step(), col("closing_note"))
    steps = with_type_and_process(
        desk, desk.activities.withColumn("closing_note", note), *columns
    )
    if "finishers" in fact_names:
        steps = with_agent(desk, steps, upper_trim("agent_name").alias("agent_key"))
    return steps
