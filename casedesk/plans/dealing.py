"""Analyst workloads and strategies for assigning queued cases.

A seat is an (active analyst, route group) pair. Each strategy derives the seat from the case's
queue position alone, so all cases can be assigned in parallel.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    get,
    lead,
    row_number,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from casedesk.operators.lookups import hint_shuffle_join
from casedesk.plans.cases import open_cases
from casedesk.plans.roster import ACTIVE, current_roster, roster_lookup, seat_keys
from casedesk.plans.routing import with_queue_position, route_cases, waiting_cases
from casedesk.sources.desk import Desk

SEAT_KEY_COLUMNS = ["route_key", "analyst_key"]


def analyst_load(desk: Desk, tie_break: str = "analyst") -> DataFrame:
    """Return each seat's open case count, group mean and rank by ascending load (`seat_pos`)."""
    seats = (
        current_roster(desk, ACTIVE)
        .dropna(subset=["route_group", "analyst"])
        .groupBy(*seat_keys())
        .agg(F.min("analyst").alias("analyst"))
    )
    open_assignments = desk.anchors.join(hint_shuffle_join(open_cases(desk)), "case_id")
    loads = open_assignments.groupBy(*seat_keys()).count()
    route_window = Window.partitionBy("route_key")
    load_rank = row_number().over(route_window.orderBy("open_load", tie_break))
    return (
        seats.join(loads, SEAT_KEY_COLUMNS, "left")
        .select(*SEAT_KEY_COLUMNS, "analyst", zeroifnull("count").alias("open_load"))
        .withColumns(
            {
                "mean_load": avg("open_load").over(route_window),
                "seats": count("*").over(route_window),
                "seat_pos": load_rank.cast("bigint"),
            }
        )
    )


def assign_round_robin(
    desk: Desk,
    queue: DataFrame,
    seats: DataFrame,
    group_col: str = "route_key",
    turn: str = "queue_pos",
) -> DataFrame:
    """Add `seat`, the row of `seats` selected by round robin, or null if the group has none."""
    seat = struct("seat_pos", *seats.drop("seat_pos", group_col).columns)
    seats_by_group = seats.groupBy(group_col).agg(
        sort_array(collect_list(seat)).alias("ring")
    )
    seat_index = ((col(turn) - 1) % size("ring")).cast("int")
    joined = queue.join(roster_lookup(desk, seats_by_group), group_col, "left")
    return joined.withColumn("seat", get("ring", seat_index)).drop("ring")


def round_robin_by_name(desk: Desk) -> DataFrame:
    """Assign routed cases round robin to their group's active analysts by name, ignoring anchors."""
    analysts = (
        current_roster(desk, ACTIVE)
        .select("route_group", "analyst")
        .dropna()
        .distinct()
    )
    name_rank = row_number().over(Window.partitionBy("route_group").orderBy("analyst"))
    queue = with_queue_position(route_cases(desk).drop("route_key"), "route_group")
    assigned = assign_round_robin(
        desk, queue, analysts.withColumn("seat_pos", name_rank), "route_group"
    )
    return assigned.select("case_id", "route_group", "queue_pos", "seat.analyst")


def level_assignment(desk: Desk) -> DataFrame:
    """Assign each waiting case to the least-loaded analyst at that point in the queue.

    A tier spans two consecutive initial loads. Within it, analysts at or below the tier's level
    receive cases round robin in name order, so each tier covers a known range of queue positions.
    """
    tiers = _build_load_tiers(analyst_load(desk))
    tier_offset = col("queue_pos") - 1 - col("dealt_before")
    analyst_index = (tier_offset % size("analysts")).cast("int")
    completed_rounds = floor(tier_offset / size("analysts"))
    within_upper_bound = col("dealt_after").isNull() | (
        col("queue_pos") <= col("dealt_after")
    )
    return (
        waiting_cases(desk)
        .join(roster_lookup(desk, tiers), "route_key")
        .filter((tier_offset >= 0) & within_upper_bound)
        .select(
            "case_id",
            "route_key",
            get("analysts", analyst_index).alias("analyst"),
            (col("level") + completed_rounds + 1).alias("load_after"),
        )
    )


def _build_load_tiers(seats: DataFrame) -> DataFrame:
    load_window = Window.partitionBy("route_key").orderBy("seat_pos")
    load = col("open_load")
    next_load = lead("open_load").over(load_window)
    cumulative_load = F.sum("open_load").over(load_window)
    tiers = seats.select(
        "route_key",
        load.alias("level"),
        sort_array(collect_list("analyst").over(load_window)).alias("analysts"),
        (load * col("seat_pos") - cumulative_load).alias("dealt_before"),
        (next_load * col("seat_pos") - cumulative_load).alias("dealt_after"),
    )
    return tiers.filter(~col("dealt_before").eqNullSafe(col("dealt_after")))
