"""Query entry points that run plans on a folder of input tables, writing only temporary data."""

from pyspark.sql import DataFrame, SparkSession

from casedesk.plans import (
    cases,
    customers,
    deadlines,
    dealing,
    handover,
    history,
    roster,
    routing,
    steps,
    worklist,
)
from casedesk.settings import DEFAULTS, Settings
from casedesk.sources.desk import Desk


def current_activity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each case's latest open step, with its work group and agent."""
    return steps.current_activity(Desk.from_folder(spark, folder, settings))


def last_finisher(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the agent who last finished department work on each case."""
    return steps.last_finisher(Desk.from_folder(spark, folder, settings))


def activity_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each step's open or closed status, work group and case label."""
    return steps.activity_status(Desk.from_folder(spark, folder, settings))


def clean_closing_notes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Strip editor markup from each step's closing note."""
    return steps.clean_closing_notes(Desk.from_folder(spark, folder, settings))


def case_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each case's status (open, closed or cancelled) and when it was closed."""
    return cases.case_status(Desk.from_folder(spark, folder, settings))


def clean_case_text(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each case's opening text to plain text."""
    return cases.clean_case_text(Desk.from_folder(spark, folder, settings))


def case_providers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each case's provider group, state, link type and removal date by customer code."""
    return cases.case_providers(Desk.from_folder(spark, folder, settings))


def roster_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one status per analyst and group from the latest roster snapshot."""
    return roster.roster_status(Desk.from_folder(spark, folder, settings))


def route_cases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the route group of each case that has reached the department."""
    return routing.route_cases(Desk.from_folder(spark, folder, settings))


def waiting_cases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the department's unassigned open cases, numbered within each route."""
    return routing.waiting_cases(Desk.from_folder(spark, folder, settings))


def analyst_load(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active analyst's open case count and position in the assignment order."""
    return dealing.analyst_load(Desk.from_folder(spark, folder, settings))


def round_robin_by_name(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign all routed cases round robin in analyst name order, ignoring anchors."""
    return dealing.round_robin_by_name(Desk.from_folder(spark, folder, settings))


def level_assignment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign waiting cases to balance analyst workloads."""
    return dealing.level_assignment(Desk.from_folder(spark, folder, settings))


def open_worklist(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each open, assigned, in-scope case with one of its open department steps."""
    return worklist.open_worklist(Desk.from_folder(spark, folder, settings))


def focal_override(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return regulatory cases assigned to the focal analyst because they request a transfer."""
    return worklist.focal_override(Desk.from_folder(spark, folder, settings))


def phase_review(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each worklist case's phase, checked against its history and the focal rule."""
    return worklist.phase_review(Desk.from_folder(spark, folder, settings))


def local_stamps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each worklist case's assignment and last update timestamps in local time."""
    return worklist.local_stamps(Desk.from_folder(spark, folder, settings))


def activity_deadlines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each step's SLA status relative to its own deadline."""
    return deadlines.activity_deadlines(Desk.from_folder(spark, folder, settings))


def case_deadlines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the SLA bucket of each open case."""
    return deadlines.case_deadlines(Desk.from_folder(spark, folder, settings))


def business_days_open(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each open case's age in business days and backlog label."""
    return deadlines.business_days_open(Desk.from_folder(spark, folder, settings))


def late_closures(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the work group that first finished a step after each missed deadline."""
    return deadlines.late_closures(Desk.from_folder(spark, folder, settings))


def analyst_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rostered analysts who worked on each case, with their latest close times."""
    return history.analyst_history(Desk.from_folder(spark, folder, settings))


def last_closer(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each case's last rostered analyst to close a step, falling back to unfinished steps."""
    return history.last_closer(Desk.from_folder(spark, folder, settings))


def last_closer_recent_steps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each case's three most recent steps by its last closer."""
    return history.last_closer_recent_steps(Desk.from_folder(spark, folder, settings))


def assignee_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the assignee's roster status and the `withheld` flag for each worklist case."""
    return handover.assignee_status(Desk.from_folder(spark, folder, settings))


def phase_precedence(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each worklist case as redistributed, shared, returning or new."""
    return handover.phase_precedence(Desk.from_folder(spark, folder, settings))


def handover_note(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a note for each worklist case stating who previously handled it."""
    return handover.handover_note(Desk.from_folder(spark, folder, settings))


def crm_reason_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ranked request counts by reason for each customer."""
    return customers.crm_reason_counts(Desk.from_folder(spark, folder, settings))


def crm_request_lines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each customer's call-centre request ids by reason."""
    return customers.crm_request_lines(Desk.from_folder(spark, folder, settings))


def crm_request_pages(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Paginate each customer's request ids by reason, for accounts too large for one row."""
    return customers.crm_request_pages(Desk.from_folder(spark, folder, settings))


def customer_case_links(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each customer with an open case to every uncancelled case on their account."""
    return customers.customer_case_links(Desk.from_folder(spark, folder, settings))


def case_history_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ranked case counts by process for each current customer."""
    return customers.case_history_counts(Desk.from_folder(spark, folder, settings))


def case_history_lines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each current customer's case ids by process."""
    return customers.case_history_lines(Desk.from_folder(spark, folder, settings))


def case_history_pages(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Paginate each current customer's case ids by process, for accounts too large for one row."""
    return customers.case_history_pages(Desk.from_folder(spark, folder, settings))


def phase_agreement(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count cases by reviewed anchor phase and classified phase to show how often they agree."""
    return handover.phase_agreement(Desk.from_folder(spark, folder, settings))
