"""Post-run monitoring queries: anchor changes and cases left without an active analyst."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, lit, struct, when

from casedesk.functions.deadlines import deadline_bucket
from casedesk.plans.cases import open_cases
from casedesk.plans.deadlines import with_waiting_time
from casedesk.plans.dealing import SEAT_KEY_COLUMNS
from casedesk.plans.roster import LEAVING, current_roster, roster_lookup, seat_keys
from casedesk.sources.desk import Desk

COMPARED_COLUMNS = ("analyst", "route_group", "phase", "origin", "reason", "profile")


def stuck_cases(desk: Desk, queue_df: DataFrame) -> DataFrame:
    """Return the cases in the department queue that have no active analyst, with the cause."""
    roster_df = (
        current_roster(desk)
        .groupBy(*seat_keys())
        .agg(bool_or(col("status").eqNullSafe(LEAVING)).alias("leaving"))
    )
    assignees_df = desk.anchors.select(
        "case_id", "analyst", *seat_keys(), lit(True).alias("anchored")
    )
    is_unassigned = col("anchored").isNull()
    cause = (
        when(is_unassigned & col("route_group").isNull(), "NO_ROUTE")
        .when(is_unassigned, "NO_SEAT")
        .when(col("leaving").isNull(), "OFF_ROSTER")
        .when(col("leaving"), "NOT_MOVED")
    )
    stuck_df = (
        queue_df.select("case_id", "route_group")
        .join(assignees_df, "case_id", "left")
        .join(roster_lookup(desk, roster_df), SEAT_KEY_COLUMNS, "left")
        .withColumn("cause", cause)
        .dropna(subset=["cause"])
        .join(open_cases(desk, "opened_at", "due_at"), "case_id")
    )
    sla = deadline_bucket("due_at", desk.settings.local_now).alias("sla")
    return with_waiting_time(desk, stuck_df).select(
        "case_id", "cause", "route_group", "analyst", sla, "business_days"
    )


def anchor_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return anchors inserted or updated between two snapshots, ignoring timestamp-only changes."""
    compared_values = struct(*COMPARED_COLUMNS)
    joined_df = after_df.select("case_id", compared_values.alias("new")).join(
        before_df.select("case_id", compared_values.alias("old")), "case_id", "left"
    )
    old, new = col("old"), col("new")
    changed_columns = [
        when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_COLUMNS
    ]
    return joined_df.filter(~old.eqNullSafe(new)).select(
        "case_id",
        when(old.isNull(), "INSERT").otherwise("UPDATE").alias("change_kind"),
        when(old.isNotNull(), concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        old["analyst"].alias("old_analyst"),
        old["phase"].alias("old_phase"),
        new["analyst"].alias("new_analyst"),
        new["phase"].alias("new_phase"),
        new["origin"].alias("new_origin"),
    )
