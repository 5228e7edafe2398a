"""Complaint rates relative to insured membership, by plan and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    make_date,
    nullif,
    sequence,
    struct,
    year,
)

from casedesk.functions.names import NOT_INFORMED, known_customer_key
from casedesk.functions.times import UNSET_DAY, day_of
from casedesk.plans.cases import is_uncancelled, deduplicate_cases, with_process
from casedesk.plans.forms import RECORD_ORDER
from casedesk.sources.desk import Desk

PER_MEMBERS = 10_000

# Report group that identifies regulator notices.
REGULATOR_GROUP = "NIP"


def complaint_rate_by_plan(desk: Desk) -> DataFrame:
    """Compute cases and regulator notices per 10,000 members, from the calendar start to today.

    Customers are attributed to the plan they held on the first day of the month.
    """
    first_month = _month_index(lit(desk.settings.calendar_start))
    last_month = _month_index(lit(desk.settings.today))
    intervals = _plan_intervals(desk, first_month, last_month)
    # Pre-aggregate identical intervals before exploding them into months.
    members = (
        intervals.groupBy("plan_name", "since", "through")
        .count()
        .withColumn("month", explode(sequence("since", "through")))
        .groupBy("month", "plan_name")
        .agg(F.sum("count").alias("members"))
    )
    complaints = (
        _monthly_cases(desk, first_month, last_month)
        .join(intervals, "customer_key")
        .filter(col("month").between(col("since"), col("through")))
        .groupBy("month", "plan_name")
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("regulator_cases").alias("regulator_cases"),
        )
    )
    month = col("month")
    counts = members.join(complaints, ["month", "plan_name"], "left").fillna(0)
    return counts.select(
        make_date(floor(month / 12), month % 12 + 1, lit(1)).alias("month_start"),
        *("plan_name", "members", "cases", "regulator_cases"),
        (PER_MEMBERS * col("cases") / col("members")).alias("case_rate"),
        (PER_MEMBERS * col("regulator_cases") / col("members")).alias("regulator_rate"),
    )


def _plan_intervals(desk: Desk, first_month: Column, last_month: Column) -> DataFrame:
    """Return each customer's non-overlapping plan intervals, from month `since` to `through`."""
    since = greatest(_month_index(date_sub("joined_on", 1)) + 1, first_month).alias(
        "since"
    )
    records = (
        desk.beneficiaries.filter(col("joined_on") != UNSET_DAY)
        .select(_customer_key(), since, struct(*RECORD_ORDER).alias("record"))
        .filter(col("customer_key").isNotNull() & (col("since") <= last_month))
        .groupBy("customer_key", "since")
        .agg(F.max("record").alias("record"))
    )
    month_before_next = (
        lead("since").over(Window.partitionBy("customer_key").orderBy("since")) - 1
    )
    last_covered_month = _month_index(
        date_sub(nullif(col("record.left_on"), lit(UNSET_DAY)), 1)
    )
    return records.select(
        "customer_key",
        coalesce("record.plan_name", lit(NOT_INFORMED)).alias("plan_name"),
        "since",
        least(month_before_next, last_covered_month, last_month).alias("through"),
    ).filter(col("since") <= col("through"))


def _monthly_cases(desk: Desk, first_month: Column, last_month: Column) -> DataFrame:
    month = _month_index(day_of("opened_at"))
    cases = with_process(
        desk, desk.cases, (col("card_group") == REGULATOR_GROUP).alias("notice")
    )
    eligible_cases = cases.filter(
        is_uncancelled() & month.between(first_month, last_month)
    )
    return (
        deduplicate_cases(
            eligible_cases, _customer_key(), month.alias("month"), "notice"
        )
        .groupBy("customer_key", "month")
        .agg(count("*").alias("cases"), count_if("notice").alias("regulator_cases"))
    )


def _customer_key() -> Column:
    return known_customer_key("customer_code").alias("customer_key")


def _month_index(date_col: Column) -> Column:
    """Convert a date to a sequential month index."""
    return year(date_col) * 12 + F.month(date_col) - 1
