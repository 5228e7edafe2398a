"""The four stages that assign cases to analysts.

Each stage takes the desk, including the anchors (assignment records) from the previous stage, and
the department's queue, and returns its proposed anchor rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, struct, when

from casedesk.functions import filled
from casedesk.functions.names import NOT_INFORMED, upper_trim
from casedesk.functions.times import moment
from casedesk.operators.lookups import hint_shuffle_join
from casedesk.plans.dealing import SEAT_KEY_COLUMNS, analyst_load, assign_round_robin
from casedesk.plans.roster import (
    ACTIVE,
    LEAVING,
    PAUSED,
    current_roster,
    roster_lookup,
    seat_keys,
)
from casedesk.plans.routing import (
    with_queue_position,
    filter_unanchored_cases,
    waiting_cases,
)
from casedesk.plans.steps import with_agent
from casedesk.sources.desk import Desk

# Anchor phases.
NEW = "NOVO"
RETURNING = "RETORNO"
REDISTRIBUTED = "REDISTRIBUICAO"

# Anchor origins: the rule that last assigned the analyst.
BY_LAST_FINISHER = "RETORNO_DIRECT"
BY_CURRENT_OWNER = "AGENTE_ATUAL_FLOW"
BY_LEAST_LOAD = "RR_LEASTLOAD_NORM"
BY_REDISTRIBUTION = "RR_SAFE"
BY_FOCAL_RULE = "FOCAL_DIRECIONAMENTO"

# Templates for an anchor's `reason` column.
OWNER_REASON = "Ancoragem do agente atual aberto no workflow: [{analyst}]"
LIGHT_LOAD_REASON = (
    "Recebeu a mais em NOVO por menor carga: tinha {open_load} vs média {mean}"
)
MOVE_REASON = (
    "Redistribuição segura: analista atual [{analyst_key}] marcado como Redistribuir na DNA; "
    "fase atual WA = [{old.phase}]; origem atual WA = [{origin}]; "
    "grupo âncora = [{old.route_group}]"
)


def returns_to_finisher(desk: Desk, queue: DataFrame) -> DataFrame:
    """Stage 1: assign a case to its last finisher, `finisher_id`, if they serve its route group."""
    eligible = current_roster(desk, ACTIVE, PAUSED).select("route_group", "analyst")
    candidates = filter_unanchored_cases(desk, queue).withColumn(
        "agent_id", col("finisher_id")
    )
    assigned = with_agent(desk, candidates, col("agent_name").alias("analyst")).join(
        roster_lookup(desk, eligible), eligible.columns, "left_semi"
    )
    return _build_anchors(desk, assigned, RETURNING, BY_LAST_FINISHER, lit(None))


def stays_with_owner(desk: Desk, queue: DataFrame) -> DataFrame:
    """Stage 2: assign a case to the owner of its open step if they serve its route group."""
    eligible = current_roster(desk, ACTIVE, PAUSED).select(
        "route_group", upper_trim("analyst").alias("analyst_key")
    )
    candidates = with_agent(
        desk,
        filter_unanchored_cases(desk, queue),
        col("agent_name").alias("analyst"),
        upper_trim("agent_name").alias("analyst_key"),
    )
    assigned = candidates.filter(col("analyst_key") != NOT_INFORMED).join(
        roster_lookup(desk, eligible), eligible.columns, "left_semi"
    )
    return _build_anchors(
        desk, assigned, RETURNING, BY_CURRENT_OWNER, filled(OWNER_REASON)
    )


def deals_by_load(desk: Desk, queue: DataFrame) -> DataFrame:
    """Stage 3: assign the remaining cases round-robin, starting with the least loaded analyst."""
    proposed = assign_round_robin(desk, waiting_cases(desk, queue), analyst_load(desk))
    assigned = proposed.filter(col("seat").isNotNull()).select(
        "case_id", "route_group", "seat.*"
    )
    formatted_mean = col("mean_load").cast("decimal(22,2)").cast("string")
    explanation = filled(
        LIGHT_LOAD_REASON, mean=regexp_replace(formatted_mean, "0$", "")
    )
    reason = when(col("open_load") < col("mean_load"), explanation)
    return _build_anchors(desk, assigned, NEW, BY_LEAST_LOAD, reason)


def redistribute_leaver_cases(desk: Desk, queue: DataFrame) -> DataFrame:
    """Stage 4: reassign the cases of `LEAVING` analysts round-robin to the rest of the group.

    A case is skipped if its route has changed since it was anchored, or if the round-robin selects
    its current analyst. The result also includes `old_analyst`.
    """
    leavers = current_roster(desk, LEAVING).select(*seat_keys())
    current_anchors = desk.anchors.select(
        "case_id", *seat_keys(), struct("*").alias("old")
    )
    candidates = current_anchors.join(
        roster_lookup(desk, leavers), SEAT_KEY_COLUMNS, "left_semi"
    ).join(hint_shuffle_join(queue), ["case_id", "route_key"])
    proposed = assign_round_robin(
        desk,
        with_queue_position(candidates),
        analyst_load(desk, tie_break="analyst_key"),
    )
    reason = filled(MOVE_REASON, origin=coalesce("old.origin", lit("NULL")))
    return proposed.filter(col("seat.analyst_key") != col("analyst_key")).select(
        "case_id",
        col("seat.analyst_key").alias("analyst"),
        "route_group",
        lit(REDISTRIBUTED).alias("phase"),
        lit(BY_REDISTRIBUTION).alias("origin"),
        "old.assigned_at",
        moment(desk.settings.utc_now).alias("updated_at"),
        reason.alias("reason"),
        col("analyst_key").alias("old_analyst"),
    )


def _build_anchors(
    desk: Desk, assigned: DataFrame, phase: str, origin: str, reason: Column
) -> DataFrame:
    now = moment(desk.settings.utc_now)
    return assigned.select(
        "case_id",
        "analyst",
        "route_group",
        lit(phase).alias("phase"),
        lit(origin).alias("origin"),
        now.alias("assigned_at"),
        now.alias("updated_at"),
        reason.cast("string").alias("reason"),
    )
