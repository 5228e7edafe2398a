"""SLA status of cases and steps, and attribution of missed deadlines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from casedesk.functions import filled
from casedesk.functions.deadlines import (
    backlog_label,
    customer_limit,
    days_past_due,
    deadline_bucket,
    step_bucket,
)
from casedesk.functions.names import fold
from casedesk.functions.times import clock_text, day_of, if_set, is_set, moment
from casedesk.operators.business_days import BusinessCalendar
from casedesk.plans.cases import is_uncancelled, deduplicate_cases, open_cases
from casedesk.plans.steps import with_type, with_type_and_process
from casedesk.sources.desk import Desk

# Missed deadlines are attributed for cases opened from this date on, in these processes.
ATTRIBUTED_SINCE = date(2025, 1, 1)
ATTRIBUTED_PROCESSES = "OUVIDORIA|NIP"

# Label templates indicating whether a missed deadline is attributed to the department.
DEPARTMENT_ATTRIBUTION = "SIM - {department}"
OTHER_ATTRIBUTION = "NÃO - {work_group}"


def business_calendar(desk: Desk) -> BusinessCalendar:
    """Build the business calendar from the desk's holidays and configured date range."""
    return BusinessCalendar(
        desk.holidays, desk.settings.calendar_start, desk.settings.calendar_end
    )


def activity_deadlines(desk: Desk) -> DataFrame:
    """Return each step's days past due, SLA bucket, customer deadline and actual finish time."""
    today = desk.settings.today
    finished_at = if_set("finished_at")
    return desk.activities.select(
        "case_id",
        "type_id",
        "agent_id",
        "started_at",
        days_past_due("due_at", today).alias("days_past_due"),
        step_bucket("due_at", "finished_at", today).alias("sla"),
        customer_limit("started_at").alias("customer_limit"),
        day_of(finished_at).alias("finished_on"),
        clock_text(finished_at).alias("finish_time"),
    )


def case_deadlines(desk: Desk) -> DataFrame:
    """Return the SLA bucket of each open case, computed with second precision."""
    bucket = deadline_bucket("due_at", desk.settings.local_now)
    return open_cases(desk, "due_at").withColumn("sla", bucket)


def with_waiting_time(desk: Desk, cases: DataFrame) -> DataFrame:
    """Add the `business_days` from `opened_at` until today, and the `backlog` label."""
    settings = desk.settings
    with_age = business_calendar(desk).with_days_between(
        cases, day_of("opened_at"), settings.today, "business_days"
    )
    return with_age.withColumn(
        "backlog", backlog_label("business_days", settings.backlog_after)
    )


def business_days_open(desk: Desk) -> DataFrame:
    """Return each open case's age in business days and last update time."""
    cases = with_waiting_time(desk, open_cases(desk, "opened_at"))
    last_updates = desk.activities.groupBy("case_id").agg(
        F.max("updated_at").alias("last_update")
    )
    return cases.join(last_updates, "case_id", "left").drop("opened_at")


def missed_deadline_date(desk: Desk) -> Column:
    """Return `missed_on`: the due date of an overdue case opened since `ATTRIBUTED_SINCE`."""
    is_attributable = col("opened_at") >= moment(ATTRIBUTED_SINCE)
    is_overdue = col("due_at") < moment(desk.settings.today)
    return when(is_attributable & is_overdue, day_of("due_at")).alias("missed_on")


def is_attributed_process() -> Column:
    """Return the `watched` flag: whether delay attribution applies to the row's process."""
    return col("process_name").rlike(ATTRIBUTED_PROCESSES).alias("watched")


def first_late_step() -> Column:
    """Return an aggregate for the earliest `watched` step with a finish date after `missed_on`."""
    is_late = col("watched") & (day_of(if_set("finished_at")) > col("missed_on"))
    return F.min(when(is_late, struct("finished_at", "type_id")))


def with_delay_attribution(desk: Desk, late_steps: DataFrame) -> DataFrame:
    """Look up each late step's `work_group` by `type_id` and add the attribution label `blame`."""
    group = col("work_group")
    department = lit(desk.settings.department)
    attribution = (
        when(group.isNull(), "")
        .when(
            group.contains(department),
            filled(DEPARTMENT_ATTRIBUTION, department=fold(department)),
        )
        .otherwise(filled(OTHER_ATTRIBUTION))
    )
    return with_type(desk, late_steps, "work_group", attribution.alias("blame"))


def late_closures(desk: Desk) -> DataFrame:
    """Return the first step finished after each case's due date, with its delay attribution."""
    steps = with_type_and_process(
        desk, desk.activities.filter(is_set("finished_at")), is_attributed_process()
    )
    # Lateness is determined by date, so only the earliest finish per day and type can be the first
    # late step. Pre-aggregating limits each case to one row per day and type.
    daily_finishes = (
        steps.filter("watched")
        .groupBy("case_id", "type_id", "watched", day_of("finished_at"))
        .agg(F.min("finished_at").alias("first_finish"))
        .select(
            "case_id", "type_id", "watched", col("first_finish").alias("finished_at")
        )
    )
    overdue = (
        desk.cases.filter(is_uncancelled())
        .select("case_id", missed_deadline_date(desk))
        .dropna()
    )
    first_late = (
        daily_finishes.join(deduplicate_cases(overdue, "missed_on"), "case_id")
        .groupBy("case_id")
        .agg(first_late_step().alias("step"))
        .dropna()
    )
    return with_delay_attribution(desk, first_late.select("case_id", "step.*")).drop(
        "type_id"
    )
