"""Deadline buckets and their aggregate metrics."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    weekday,
    when,
)

from casedesk.functions import ColumnOrName, as_column
from casedesk.functions.times import day_of, is_unset, moment

# Bucket labels used in reports.
OVERDUE = "VENCIDO"
DUE_TODAY = "VENCENDO HOJE"
DUE_TOMORROW = "VENCENDO AMANHA"
ON_TIME = "NO PRAZO"
BACKLOG = "BACKLOG"

BUCKET_METRICS = {
    "on_time": ON_TIME,
    "due_tomorrow": DUE_TOMORROW,
    "due_today": DUE_TODAY,
    "overdue": OVERDUE,
}
CARD_METRICS = ("cases", *BUCKET_METRICS)

CUSTOMER_LIMIT_DAYS = 4
FRIDAY = 4


def deadline_bucket(due_at: ColumnOrName, now: datetime) -> Column:
    """Bucket an active deadline as of the local time `now`; null if there is no deadline."""
    due_at = as_column(due_at)
    return (
        when(due_at < moment(now), OVERDUE)
        .when(due_at < moment(now.date() + timedelta(days=1)), DUE_TODAY)
        .when(due_at < moment(now.date() + timedelta(days=2)), DUE_TOMORROW)
        .when(due_at.isNotNull(), ON_TIME)
    )


def step_bucket(due_at: ColumnOrName, finished_at: ColumnOrName, today: date) -> Column:
    """Bucket a step by date only, as of today if it is open and as of its finish date otherwise."""
    midnight = datetime.combine(today, datetime.min.time())
    days_late = datediff(day_of(finished_at), day_of(due_at))
    return (
        when(is_unset(finished_at), deadline_bucket(due_at, midnight))
        .when(days_late <= 0, ON_TIME)
        .when(days_late > 0, OVERDUE)
    )


def days_past_due(due_at: ColumnOrName, today: date) -> Column:
    """Return the calendar days since the due date; negative if it is in the future."""
    return datediff(lit(today), day_of(due_at)).cast("bigint")


def customer_limit(started_at: ColumnOrName) -> Column:
    """Return the customer-facing due date: start plus four days, rolling weekends to Monday."""
    due_date = date_add(day_of(started_at), CUSTOMER_LIMIT_DAYS)
    return date_add(due_date, greatest(weekday(due_date) - FRIDAY, lit(0)))


def backlog_label(business_days: ColumnOrName, threshold_days: int) -> Column:
    """Return the BACKLOG label if `business_days` exceeds the threshold, otherwise ON_TIME."""
    return when(as_column(business_days) > threshold_days, BACKLOG).otherwise(ON_TIME)


def bucket_counts(bucket: ColumnOrName) -> list[Column]:
    """Return aggregate expressions for total and per-bucket counts. Expects one row per case."""
    bucket = as_column(bucket)
    counts = [
        count_if(bucket == label).alias(name) for name, label in BUCKET_METRICS.items()
    ]
    return [count("*").alias("cases"), *counts]
