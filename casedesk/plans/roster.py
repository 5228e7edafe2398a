"""Analyst roster: route group membership and status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from casedesk.functions import is_true
from casedesk.functions.names import NOT_INFORMED, fold, upper_trim
from casedesk.operators.lookups import broadcast_if_small
from casedesk.operators.picking import latest_snapshot
from casedesk.sources.desk import Desk

# Raw status values. Active analysts receive new cases, paused analysts only keep existing cases,
# and leaving analysts must have their cases reassigned.
ACTIVE = "Ativo"
PAUSED = "Pausado"
LEAVING = "Redistribuir"


def current_roster(desk: Desk, *statuses: str) -> DataFrame:
    """Return the latest roster snapshot, optionally filtered by exact match on `statuses`."""
    snapshot = latest_snapshot(desk.roster, "loaded_on")
    return snapshot.filter(col("status").isin(*statuses)) if statuses else snapshot


def roster_lookup(desk: Desk, df: DataFrame) -> DataFrame:
    """Broadcast `df` if the roster is small. `df` must have no more rows than the roster."""
    return broadcast_if_small(df, desk.roster)


def seat_keys() -> list[Column]:
    """Return the join keys between anchors and roster rows: `route_key` and `analyst_key`."""
    return [
        fold("route_group").alias("route_key"),
        upper_trim("analyst").alias("analyst_key"),
    ]


def status_sort_key(status: Column) -> Column:
    """Build an ascending sort key for a normalized status: leaving, active, then all others."""
    rank = (
        when(status == LEAVING.upper(), 0)
        .when(status == ACTIVE.upper(), 1)
        .otherwise(2)
    )
    return when(status.isNotNull(), struct(rank.alias("rank"), status.alias("status")))


def resolve_statuses(roster: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate roster rows to one status per group, analyst and any `extra_keys`."""
    normalized = roster.select(
        *extra_keys,
        upper_trim("route_group").alias("group_key"),
        fold("analyst").alias("name_key"),
        upper_trim("status").alias("status"),
    ).dropna(subset=["group_key", "name_key"])
    return normalized.groupBy(*extra_keys, "group_key", "name_key").agg(
        F.min(status_sort_key(col("status")))["status"].alias("status"),
        is_true(bool_or(col("status") == ACTIVE.upper())).alias("any_active"),
    )


def roster_status(desk: Desk) -> DataFrame:
    """Return one status per analyst and group from the latest roster snapshot."""
    return resolve_statuses(current_roster(desk))


def rostered_agents(desk: Desk) -> DataFrame:
    """Return agent accounts on the current roster with their `name_key`, broadcast if small."""
    names = current_roster(desk).select(fold("analyst").alias("name_key"))
    accounts = desk.agents.filter(col("agent_name") != NOT_INFORMED).select(
        "agent_id", "agent_name", fold("agent_name").alias("name_key")
    )
    rostered = accounts.join(roster_lookup(desk, names), "name_key", "left_semi")
    return broadcast_if_small(rostered, desk.agents)
