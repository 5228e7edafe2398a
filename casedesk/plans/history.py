"""Case handling history: the rostered analysts on each case and when they last closed a step."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    first,
    map_from_entries,
    struct,
    when,
)

from casedesk.functions.names import upper_trim
from casedesk.functions.times import if_set
from casedesk.operators.picking import top_per_key
from casedesk.plans.roster import rostered_agents
from casedesk.plans.steps import is_work
from casedesk.sources.desk import Desk

# Sort descending on these columns to find a case's latest step. Unfinished steps rank last.
RECENCY_ORDER = ("closed_at", "type_id", "agent_id")


def history_steps(desk: Desk) -> DataFrame:
    """Return all work steps by rostered analysts, with a null `closed_at` for unfinished steps."""
    steps = desk.activities.filter(is_work()).join(rostered_agents(desk), "agent_id")
    return steps.withColumn("closed_at", if_set("finished_at"))


def latest_step() -> Column:
    """Return an aggregate for the latest history step, including its analyst's name and key."""
    is_history_step = is_work() & col("name_key").isNotNull()
    return F.max(
        when(is_history_step, struct(*RECENCY_ORDER, "agent_name", "name_key"))
    )


def handler_columns() -> list[Column]:
    """Return the `closer` and `closes` aggregates over each analyst's latest `step`.

    `closer` is the latest step overall. `closes` maps name keys to close times, so its size is
    bounded by the roster, regardless of the case's step count.
    """
    entry = when(col("step").isNotNull(), struct("name_key", "step.closed_at"))
    close_times = map_from_entries(collect_list(entry))
    return [F.max("step").alias("closer"), close_times.alias("closes")]


def get_case_handlers(desk: Desk) -> DataFrame:
    """Compute the `handler_columns` aggregates for each case."""
    latest = (
        history_steps(desk)
        .groupBy("case_id", "name_key")
        .agg(latest_step().alias("step"))
    )
    return latest.groupBy("case_id").agg(*handler_columns())


def analyst_history(desk: Desk) -> DataFrame:
    """Return the latest close time for each case and analyst who worked on it."""
    per_analyst = history_steps(desk).groupBy("case_id", "name_key")
    return per_analyst.agg(F.max("closed_at").alias("last_close"))


def last_closer(desk: Desk) -> DataFrame:
    """Return the analyst who last closed a step of each case, falling back to unfinished steps."""
    latest = history_steps(desk).groupBy("case_id").agg(latest_step().alias("step"))
    return latest.select(
        "case_id",
        "step.agent_name",
        "step.name_key",
        col("step.closed_at").alias("last_close"),
    )


def last_closer_recent_steps(desk: Desk, limit: int = 3) -> DataFrame:
    """Return each case's `limit` most recent steps by its last closer."""
    steps = history_steps(desk).withColumn("agent_key", upper_trim("agent_name"))
    latest_first = [desc_nulls_last(column) for column in RECENCY_ORDER]
    # The top N steps per analyst are enough to identify the last closer.
    recent = top_per_key(
        steps, ["case_id", "agent_key"], latest_first, limit, "recency"
    )
    closer = first("agent_key").over(
        Window.partitionBy("case_id").orderBy(*latest_first)
    )
    return (
        recent.withColumn("closer", closer)
        .filter(col("agent_key") == col("closer"))
        .select("case_id", "recency", "name_key", "closed_at")
    )
