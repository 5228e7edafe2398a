"""Analyst performance metrics and roster status history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    log1p,
    max_by,
    posexplode,
    row_number,
    sort_array,
    trunc,
)

from casedesk.functions.names import fold, upper_trim
from casedesk.functions.times import HOUR, date_text, day_of, is_set, to_local
from casedesk.operators.medians import exact_medians
from casedesk.plans.history import history_steps
from casedesk.plans.roster import resolve_statuses, roster_lookup
from casedesk.plans.steps import handling_hours, deduplicate_steps
from casedesk.sources.desk import Desk
from casedesk.sources.scratch import materialize

ROSTER_KEY = ("group_key", "name_key")

# The median search uses log-scale buckets of handling time, with a relative width of about 1 / this.
MEDIAN_BUCKET_RESOLUTION = 32


def analyst_scorecard(desk: Desk) -> DataFrame:
    """Compute finished steps, late steps and handling time per rostered analyst and month."""
    group_keys = ["name_key", "month"]
    finished_steps = (
        history_steps(desk)
        .filter(is_set("finished_at"))
        .drop("agent_name", "closed_at")
    )
    steps = materialize(
        deduplicate_steps(finished_steps).select(
            "name_key",
            trunc(day_of("finished_at"), "month").alias("month"),
            "case_id",
            (col("finished_at") > col("due_at")).alias("late"),
            handling_hours().alias("hours"),
        ),
        "scored-steps",
    )
    metrics = steps.groupBy(*group_keys).agg(
        count("*").alias("steps_done"),
        count_distinct("case_id").alias("cases"),
        count_if("late").alias("late_steps"),
        avg("hours").alias("mean_hours"),
    )
    bucket = floor(log1p(col("hours") * HOUR) * MEDIAN_BUCKET_RESOLUTION)
    medians = exact_medians(steps, group_keys, "hours", bucket, "median_hours")
    return (
        metrics.join(medians, group_keys, "left")
        .withColumn("month", date_text("month", "yyyy-MM"))
        .withColumnRenamed("month", "finish_month")
    )


def roster_loads(desk: Desk) -> DataFrame:
    """Return each roster load date with its `load_number` and `next_load` date."""
    loads = desk.roster.agg(sort_array(collect_set("loaded_on")).alias("loads"))
    numbered = loads.select(
        "loads", posexplode("loads").alias("load_number", "loaded_on")
    )
    return numbered.withColumn("next_load", get("loads", col("load_number") + 1)).drop(
        "loads"
    )


def roster_spells(desk: Desk) -> DataFrame:
    """Collapse consecutive same-status roster loads into SCD type 2 rows per analyst and group."""
    statuses = resolve_statuses(desk.roster, "loaded_on").join(
        roster_lookup(desk, roster_loads(desk)), "loaded_on"
    )
    # Gaps and islands: load_number - row_num is constant over consecutive loads with one status.
    row_num = row_number().over(
        Window.partitionBy(*ROSTER_KEY, "status").orderBy("loaded_on")
    )
    islands = statuses.withColumn("spell", col("load_number") - row_num)
    return (
        islands.groupBy(*ROSTER_KEY, "status", "spell")
        .agg(
            F.min("loaded_on").alias("valid_from"),
            max_by("next_load", "loaded_on").alias("valid_to"),
            count("*").alias("loads"),
        )
        .select(*ROSTER_KEY, "valid_from", "valid_to", "status", "loads")
    )


def status_at_assignment(desk: Desk) -> DataFrame:
    """Join each assignment in `desk.anchors` to the roster snapshot as of its assignment date."""
    loads = desk.roster.agg(collect_set("loaded_on")).scalar()
    statuses = resolve_statuses(desk.roster, "loaded_on")
    effective_load = array_max(
        F.filter("loads", lambda load: load <= col("assigned_on"))
    )
    assignments = desk.anchors.select(
        "case_id",
        day_of(to_local("assigned_at", desk.settings.zone)).alias("assigned_on"),
        loads.alias("loads"),
        upper_trim("route_group").alias("group_key"),
        fold("analyst").alias("name_key"),
    )
    return (
        assignments.withColumn("loaded_on", effective_load)
        .join(roster_lookup(desk, statuses), ["loaded_on", *ROSTER_KEY], "left")
        .select(
            "case_id",
            "assigned_on",
            "loaded_on",
            col("any_active").isNotNull().alias("on_roster"),
            "status",
        )
    )
