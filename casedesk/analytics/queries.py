"""Query entry points that run each analysis on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from casedesk.analytics import (
    escalations,
    estimates,
    flow,
    households,
    plan_rates,
    service_levels,
    staffing,
)
from casedesk.settings import DEFAULTS, Settings
from casedesk.sources.desk import Desk


def backlog_by_day(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pending, overdue and backlog cases per process for each past day."""
    return service_levels.backlog_by_day(Desk.from_folder(spark, folder, settings))


def sla_compliance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly share of cases closed on time per report group, with subtotals."""
    return service_levels.sla_compliance(Desk.from_folder(spark, folder, settings))


def resolution_curve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the share of cases still open by process and age in business days."""
    return service_levels.resolution_curve(Desk.from_folder(spark, folder, settings))


def complaint_rate_by_plan(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly complaints and regulator notices per 10,000 members of each plan."""
    return plan_rates.complaint_rate_by_plan(Desk.from_folder(spark, folder, settings))


def overdue_by_location(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the cities in each state by number of overdue open cases."""
    return service_levels.overdue_by_location(Desk.from_folder(spark, folder, settings))


def time_with_department(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time each case spent with the department, counting overlapping steps once."""
    return flow.time_with_department(Desk.from_folder(spark, folder, settings))


def group_handoffs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate handoffs between work groups, including bounces back to the sending group."""
    return flow.group_handoffs(Desk.from_folder(spark, folder, settings))


def expected_remaining_steps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the steps remaining after each activity type, including loops."""
    return flow.expected_remaining_steps(Desk.from_folder(spark, folder, settings))


def analyst_scorecard(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly throughput, late steps and handling time per rostered analyst."""
    return staffing.analyst_scorecard(Desk.from_folder(spark, folder, settings))


def roster_spells(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each analyst's status history per group, with validity dates."""
    return staffing.roster_spells(Desk.from_folder(spark, folder, settings))


def status_at_assignment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each assigned analyst's roster status as of the assignment date."""
    return staffing.status_at_assignment(Desk.from_folder(spark, folder, settings))


def calls_before_case(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the customer's calls in the 30 days before each case was opened."""
    return escalations.calls_before_case(Desk.from_folder(spark, folder, settings))


def repeat_cases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cases opened within 90 days of the previous one for the same customer and process."""
    return escalations.repeat_cases(Desk.from_folder(spark, folder, settings))


def household_clusters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customer codes into households by shared account and patients named on cases."""
    return households.household_clusters(Desk.from_folder(spark, folder, settings))


def approx_distinct_customers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customers opening cases per process and month, with totals."""
    return estimates.approx_distinct_customers(
        Desk.from_folder(spark, folder, settings)
    )


def approx_handling_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the p50, p90 and p99 handling times per work group and process."""
    return estimates.approx_handling_quantiles(
        Desk.from_folder(spark, folder, settings)
    )


def approx_frequent_callers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most frequent accounts in the call-centre log, with estimated row counts."""
    return estimates.approx_frequent_callers(Desk.from_folder(spark, folder, settings))
