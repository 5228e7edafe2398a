"""Case statuses, lookup joins and opening text processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, struct, when

from casedesk.functions import ColumnOrName
from casedesk.functions.text import plain_words
from casedesk.functions.times import clock_text, day_of, if_set, is_set, is_unset
from casedesk.operators.lookups import broadcast_if_small, join_skewed
from casedesk.sources.desk import Desk

# Case status labels used in reports.
OPEN = "ABERTO"
CLOSED = "FECHADO"
CANCELLED = "CANCELADO"

# Regex that matches a transfer request in an opening text.
TRANSFER_PATTERN = "trans|redesignação"

# Default group for a case with no provider, or whose provider has no group.
OTHER_PROVIDERS = "DEMAIS"


def is_uncancelled() -> Column:
    """Return whether a case is known not to be cancelled."""
    return is_unset("cancelled_at")


def is_open() -> Column:
    """Return whether a case is known to be neither closed nor cancelled."""
    return is_uncancelled() & is_unset("closed_at")


def is_closed() -> Column:
    """Return whether a case was closed without being cancelled."""
    return is_uncancelled() & is_set("closed_at")


def open_label(end_time: ColumnOrName) -> Column:
    """Return `OPEN` if `end_time` is unset, and `CLOSED` for any other value, including null."""
    return when(is_unset(end_time), OPEN).otherwise(CLOSED)


def asks_for_transfer() -> Column:
    """Return whether a case's opening text mentions a transfer or a reassignment."""
    return lower("opening_text").rlike(TRANSFER_PATTERN)


def deduplicate_cases(cases: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per case with `columns`, which are computed before the shuffle.

    Rows that share a case_id are exact duplicates, so it does not matter which one is kept.
    """
    return cases.select("case_id", *columns).dropDuplicates(["case_id"])


def open_cases(desk: Desk, *columns: ColumnOrName) -> DataFrame:
    """Return one row per open case with `columns`."""
    if desk.facts is not None:
        return desk.facts.select("case_id", *columns)
    return deduplicate_cases(desk.cases.filter(is_open()), *columns)


def with_process(desk: Desk, df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Add `columns` from the process lookup; expressions are computed once per process."""
    lookup = desk.processes.select("process_id", *columns)
    return df.join(broadcast_if_small(lookup, desk.processes), "process_id", "left")


def with_complement(desk: Desk, df: DataFrame) -> DataFrame:
    """Add `complement_name` from the complement lookup."""
    return df.join(broadcast_if_small(desk.complements), "complement_id", "left")


def case_status(desk: Desk) -> DataFrame:
    """Return each case's status, with its closing date and time if set."""
    status = (
        when(is_open(), OPEN)
        .when(is_closed(), CLOSED)
        .when(~is_uncancelled(), CANCELLED)
    )
    closed_at = if_set("closed_at")
    return deduplicate_cases(desk.cases, "closed_at", "cancelled_at").select(
        "case_id",
        status.alias("status"),
        day_of(closed_at).alias("closed_on"),
        clock_text(closed_at).alias("close_time"),
    )


def clean_case_text(desk: Desk) -> DataFrame:
    """Return each case's opening text, normalized to plain words."""
    texts = deduplicate_cases(desk.cases, "opening_text")
    return texts.select("case_id", plain_words("opening_text").alias("clean_text"))


def case_providers(desk: Desk) -> DataFrame:
    """Join each case to the latest provider registration that matches its `customer_code`."""
    provider_cols = (
        "provider_id",
        "provider_group",
        "state_code",
        "link_type",
        "removed_on",
    )
    latest_providers = desk.providers.groupBy("provider_code").agg(
        F.max(struct(*provider_cols))
    )
    cases = join_skewed(
        deduplicate_cases(desk.cases, "customer_code"),
        latest_providers.toDF("customer_code", "provider"),
        "customer_code",
        "left",
        source=desk.providers,
        spread_by=["case_id"],
        census=desk.cases,
    )
    group = coalesce(nullif(col("provider_group"), lit("")), lit(OTHER_PROVIDERS))
    return cases.select("case_id", "provider.*").withColumn("provider_group", group)
