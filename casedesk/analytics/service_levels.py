"""Service-level metrics by day, month, case age and location."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    product,
    rank,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from casedesk.functions import is_true
from casedesk.functions.deadlines import OVERDUE, deadline_bucket
from casedesk.functions.names import NOT_INFORMED, fold
from casedesk.functions.times import date_text, day_of, if_set, is_set
from casedesk.plans.cases import (
    is_closed,
    is_open,
    deduplicate_cases,
    open_cases,
    with_process,
)
from casedesk.plans.deadlines import business_calendar
from casedesk.plans.locations import NO_CITY, NO_STATE, opened_cases, with_location
from casedesk.plans.report import NO_PROCESS, TOTAL, UNMAPPED
from casedesk.sources.desk import Desk

DAILY_COUNTS = ("pending", "overdue", "backlog")


def backlog_by_day(desk: Desk) -> DataFrame:
    """Count pending, overdue and backlog cases per process at the end of each past day.

    Counts are running sums of deltas: +1 on the day a case enters a state and -1 on the day the
    case ends. The cost is therefore independent of how long cases stay open.
    """
    first_day = desk.settings.calendar_start
    last_day = desk.settings.today - timedelta(days=1)
    deltas = (
        _daily_count_deltas(desk)
        .filter(col("day") <= last_day)
        .groupBy("process_id", greatest("day", lit(first_day)).alias("day"))
        .agg(*(F.sum(name).alias(name) for name in DAILY_COUNTS))
    )
    window = Window.partitionBy("process_id").orderBy("day")
    running_totals = deltas.withColumns(
        {
            **{name: F.sum(name).over(window) for name in DAILY_COUNTS},
            "until": coalesce(date_sub(lead("day").over(window), 1), lit(last_day)),
        }
    )
    return running_totals.filter(
        (col("pending") > 0) & (col("day") <= col("until"))
    ).select(
        explode(sequence("day", "until")).alias("on_date"), "process_id", *DAILY_COUNTS
    )


def sla_compliance(desk: Desk) -> DataFrame:
    """Compute the share of cases closed on time per month and report group, with subtotals."""
    closed_cases = desk.cases.filter(
        is_closed() & is_set("opened_at") & is_set("due_at")
    )
    cases = deduplicate_cases(
        closed_cases,
        "process_id",
        day_of("opened_at").alias("opened_on"),
        day_of("closed_at").alias("closed_on"),
        (col("closed_at") <= col("due_at")).alias("in_time"),
    )
    cases_with_age = business_calendar(desk).with_days_between(
        with_process(desk, cases, "card_group"),
        col("opened_on"),
        col("closed_on"),
        "days",
    )
    group_stats = cases_with_age.groupBy(
        trunc("closed_on", "month").alias("month"),
        coalesce("card_group", lit(UNMAPPED)).alias("group"),
    ).agg(
        F.count("*").alias("cases"),
        count_if("in_time").alias("on_time"),
        F.sum("days").alias("days"),
    )
    totals = group_stats.rollup("month", "group").agg(
        *(F.sum(name).alias(name) for name in ("cases", "on_time", "days"))
    )
    grain = (
        when(isnull("month"), "ALL").when(isnull("group"), "MONTH").otherwise("GROUP")
    )
    return totals.filter(col("cases") > 0).select(
        grain.alias("grain"),
        coalesce(date_text("month", "yyyy-MM"), lit(TOTAL)).alias("closed_month"),
        coalesce("group", lit(TOTAL)).alias("card_group"),
        "cases",
        "on_time",
        (col("on_time") / col("cases")).alias("on_time_share"),
        (col("days") / col("cases")).alias("mean_business_days"),
    )


def resolution_curve(desk: Desk) -> DataFrame:
    """Compute the Kaplan-Meier share of cases still open by process and age in business days.

    Open cases are right-censored at their current age to avoid understating resolution times.
    """
    is_valid = is_set("opened_at") & col("process_id").isNotNull()
    last_seen = coalesce(day_of(if_set("closed_at")), lit(desk.settings.today))
    cases = deduplicate_cases(
        desk.cases.filter((is_open() | is_closed()) & is_valid),
        "process_id",
        day_of("opened_at").alias("opened_on"),
        last_seen.alias("last_seen"),
        is_closed().alias("closed"),
    )
    cases_with_age = business_calendar(desk).with_days_between(
        cases, col("opened_on"), col("last_seen"), "age"
    )
    age_counts = cases_with_age.groupBy("process_id", "age").agg(
        F.count("*").alias("cases"), count_if("closed").alias("closures")
    )
    window = Window.partitionBy("process_id")
    survival_rate = 1 - col("closures") / col("at_risk")
    return (
        age_counts.withColumn(
            "at_risk", F.sum("cases").over(window.orderBy(desc("age")))
        )
        .filter(col("closures") > 0)
        .select("process_id", "age", "at_risk", "closures")
        .withColumn("still_open", product(survival_rate).over(window.orderBy("age")))
    )


def overdue_by_location(desk: Desk) -> DataFrame:
    """Rank the cities in each state by number of overdue open cases."""
    is_overdue = (deadline_bucket("due_at", desk.settings.local_now) == OVERDUE).alias(
        "late"
    )
    cases = with_location(
        desk, open_cases(desk, "process_id", is_overdue), opened_cases(desk)
    )
    city_counts = cases.groupBy(
        _normalize_location("state_code", NO_STATE),
        _normalize_location("city", NO_CITY),
    ).agg(F.count("*").alias("cases"), count_if("late").alias("overdue"))
    state_window = Window.partitionBy("state_code")
    return city_counts.withColumns(
        {
            "state_share": try_divide("overdue", F.sum("overdue").over(state_window)),
            "city_rank": rank()
            .over(state_window.orderBy(desc("overdue")))
            .cast("bigint"),
        }
    )


def _daily_count_deltas(desk: Desk) -> DataFrame:
    """Return up to four rows per case with `process_id`, `day` and the daily count deltas."""
    dated_cases = desk.cases.filter(is_set("opened_at")).dropna(
        subset=["closed_at", "cancelled_at"]
    )
    opened_on = day_of("opened_at")
    overdue_from = when(isnotnull("due_at"), greatest(opened_on, day_of("due_at")))
    cases = deduplicate_cases(
        dated_cases,
        coalesce("process_id", lit(NO_PROCESS)).alias("process_id"),
        day_of(least(if_set("closed_at"), if_set("cancelled_at"))).alias("ended_on"),
        opened_on.alias("pending_from"),
        overdue_from.alias("overdue_from"),
    )
    cases = business_calendar(desk).with_day_after(
        cases, col("pending_from"), desk.settings.backlog_after + 1, "backlog_from"
    )
    increments = {}
    for name in DAILY_COUNTS:
        start = col(f"{name}_from")
        increments[name] = (
            start.isNotNull() & ~is_true(col("ended_on") <= start)
        ).cast("int")
    entry_deltas = [
        _delta_struct(f"{name}_from", {name: increments[name]}) for name in DAILY_COUNTS
    ]
    exit_delta = _delta_struct(
        "ended_on", {name: -count for name, count in increments.items()}
    )
    return cases.select("process_id", inline(array(*entry_deltas, exit_delta)))


def _delta_struct(date_col: str, deltas: dict[str, Column]) -> Column:
    fields = (deltas.get(name, lit(0)).alias(name) for name in DAILY_COUNTS)
    return struct(col(date_col).alias("day"), *fields)


def _normalize_location(column: str, default: str) -> Column:
    name = fold(column)
    return when(name.isin("", NOT_INFORMED), default).otherwise(name).alias(column)
