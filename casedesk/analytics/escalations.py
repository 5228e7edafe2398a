"""Escalation indicators: calls made before a case was opened, and repeat cases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, when, zeroifnull

from casedesk.functions import is_true
from casedesk.functions.names import known_customer_key
from casedesk.functions.times import day_of, is_set, is_unset
from casedesk.operators.sequences import Ordering, apply_ordered_by_key
from casedesk.plans.cases import is_uncancelled, deduplicate_cases
from casedesk.sources.desk import Desk

CALL_WINDOW = timedelta(hours=720)
REPEAT_DAYS = 90


def calls_before_case(desk: Desk, window: timedelta = CALL_WINDOW) -> DataFrame:
    """Count the customer's calls in the lookback window before each case was opened.

    To avoid a range join between cases and calls, the window boundaries are sorted together with
    the customer's calls. The result is the difference in cumulative call count between them.
    """
    requests = _filter_dated_customer_rows(desk.crm_requests)
    cases = _filter_dated_customer_rows(desk.cases)
    calls = (
        requests.groupBy("customer_key", "request_id")
        .agg(F.min("opened_at").alias("at"))
        .withColumn("call_at", col("at"))
    )
    window_bounds = deduplicate_cases(cases, "customer_key", "opened_at").select(
        "customer_key",
        "case_id",
        explode(array(col("opened_at") - window, "opened_at")).alias("at"),
    )
    events = calls.unionByName(window_bounds, allowMissingColumns=True)
    customer_keys = requests.select("customer_key").union(cases.select("customer_key"))
    # Boundary rows have a null request_id, so they sort before calls with the same timestamp.
    order_cols = ["at", "request_id", "case_id"]
    call_stats = apply_ordered_by_key(
        events, ["customer_key"], order_cols, _cumulative_call_stats, customer_keys
    )
    call_count = zeroifnull(F.max("seen_count") - F.min("seen_count"))
    last_call_at = when(call_count > 0, F.max("seen_max"))
    return (
        call_stats.unionByName(desk.cases.select("case_id"), allowMissingColumns=True)
        .groupBy("case_id")
        .agg(call_count.alias("calls"), last_call_at.alias("last_call_at"))
    )


def repeat_cases(desk: Desk, within_days: int = REPEAT_DAYS) -> DataFrame:
    """Return cases opened within `within_days` of the previous one per customer and process."""
    eligible_cases = _filter_dated_customer_rows(desk.cases).filter(
        is_uncancelled() & col("process_id").isNotNull()
    )
    with_previous = apply_ordered_by_key(
        eligible_cases.select(
            "customer_key", "process_id", "case_id", "opened_at", "closed_at"
        ),
        ["customer_key", "process_id"],
        ["opened_at", "case_id"],
        _with_previous_case,
        eligible_cases,
    )
    gap_days = datediff(day_of("opened_at"), day_of("previous.opened_at")).cast(
        "bigint"
    )
    prev_closed_at = col("previous.closed_at")
    return with_previous.filter(gap_days <= within_days).select(
        "case_id",
        "customer_key",
        "process_id",
        col("previous.case_id").alias("previous_case_id"),
        gap_days.alias("gap_days"),
        is_true(is_unset(prev_closed_at) | (prev_closed_at > col("opened_at"))).alias(
            "was_open"
        ),
    )


def _filter_dated_customer_rows(df: DataFrame) -> DataFrame:
    """Add `customer_key` and keep rows with a known customer and a valid `opened_at`."""
    keyed_df = df.withColumn("customer_key", known_customer_key("customer_code"))
    return keyed_df.filter(col("customer_key").isNotNull() & is_set("opened_at"))


def _cumulative_call_stats(events: DataFrame, ordering: Ordering) -> DataFrame:
    window_bounds = ordering.with_seen(events, "call_at").filter(
        col("case_id").isNotNull()
    )
    return window_bounds.select("case_id", "seen_count", "seen_max")


def _with_previous_case(cases: DataFrame, ordering: Ordering) -> DataFrame:
    return ordering.with_previous(
        ordering.distinct(cases), "case_id", "opened_at", "closed_at"
    )
