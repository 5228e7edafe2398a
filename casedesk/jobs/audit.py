"""Audit job: find and quarantine input rows that cause dropped or duplicated cases."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)

from casedesk.functions.times import is_set
from casedesk.jobs.run import Run
from casedesk.operators.lookups import join_skewed, hint_shuffle_join
from casedesk.operators.skew import find_hot_keys
from casedesk.plans.cases import deduplicate_cases
from casedesk.plans.steps import is_open_step, with_agent, with_type
from casedesk.sources.desk import Desk, table_path
from casedesk.sources.schemas import SCHEMAS, find_schema_mismatches

AUDITED_TABLES = (
    "wf_cases",
    "wf_activities",
    "case_fields",
    "beneficiaries",
    "anchors",
    "agents",
    "activity_types",
)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


class TableAudit(NamedTuple):
    """A table's rows joined to their lookups, with a per-row failure count for each check."""

    table: str
    rows: DataFrame
    failures: Mapping[str, Column]


def validate_input_schemas(spark: SparkSession, input_folder: str) -> None:
    """Raise on missing or mistyped columns, which would otherwise read as null or fail the scan."""
    mismatches = [
        mismatch
        for table in AUDITED_TABLES
        for mismatch in find_schema_mismatches(
            table, spark.read.parquet(table_path(input_folder, table)).schema
        )
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def audit(run: Run) -> DataFrame:
    """Write failing rows to `quarantine` and return `all_rows` and `bad_rows` counts per check.

    Each quarantine row contains the `check_name`, the `source_table`, the input row as a JSON
    `record`, and the number of identical input rows that failed.
    """
    desk = run.inputs
    table_audits = [
        _audit_cases(desk),
        _audit_activities(desk),
        _audit_anchors(desk),
        _audit_fields(desk),
    ]
    quarantine = run.table("quarantine")
    quarantine.replace(
        reduce(DataFrame.union, map(_failed_rows, table_audits)), run.step("audit")
    )
    totals_df = reduce(
        DataFrame.union,
        (_row_counts_by_check(desk, table_audit) for table_audit in table_audits),
    )
    counts_df = totals_df.unionByName(quarantine.read(), allowMissingColumns=True)
    return counts_df.groupBy("check_name").agg(
        F.max("all_rows").alias("all_rows"),
        zeroifnull(F.sum("bad_rows")).alias("bad_rows"),
    )


def _audit_cases(desk: Desk) -> TableAudit:
    customer_codes_df = desk.beneficiaries.select("customer_code").distinct()
    members_df = customer_codes_df.withColumn("insured", lit(True))
    cases_df = _deduplicate_and_join(
        desk.cases, members_df, "customer_code", desk.beneficiaries, ["case_id"]
    )
    is_uninsured = col("customer_code").isNotNull() & col("insured").isNull()
    copies = col("copies")
    return TableAudit(
        "wf_cases",
        cases_df,
        {"case_copy": copies - 1, "case_without_member": when(is_uninsured, copies)},
    )


def _audit_activities(desk: Desk) -> TableAudit:
    activities_df = _join_cases(desk, desk.activities)
    activities_df = with_type(desk, activities_df, lit(True).alias("known_type"))
    activities_df = with_agent(desk, activities_df, lit(True).alias("known_agent"))
    failure_conditions = {
        "activity_without_case": col("listed").isNull(),
        "activity_without_type": col("known_type").isNull(),
        "activity_without_agent": col("agent_id").isNotNull()
        & col("known_agent").isNull(),
        "activity_ends_early": is_set("finished_at")
        & (col("finished_at") < col("started_at")),
        "activity_left_open": is_open_step() & col("case_ended"),
    }
    copies = col("copies")
    failures = {
        name: when(condition, copies) for name, condition in failure_conditions.items()
    }
    return TableAudit(
        "wf_activities", activities_df, {"activity_copy": copies - 1, **failures}
    )


def _audit_anchors(desk: Desk) -> TableAudit:
    orphans_df = desk.anchors.join(
        deduplicate_cases(desk.cases), "case_id", "left_anti"
    )
    return TableAudit("anchors", orphans_df, {"anchor_without_case": lit(1)})


def _audit_fields(desk: Desk) -> TableAudit:
    orphan_count = when(col("listed").isNull(), col("copies"))
    fields_df = _join_cases(desk, desk.case_fields)
    return TableAudit("case_fields", fields_df, {"field_without_case": orphan_count})


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _count_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count duplicates like `_count_duplicates`, so a join on `key` reuses the shuffle and sort."""
    window = Window.partitionBy(key, *df.drop(key).columns).orderBy(key)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "copies": count("*").over(unbounded_window),
        "_copy": row_number().over(window),
    }
    return (
        df.repartition(key).withColumns(counts).filter(col("_copy") == 1).drop("_copy")
    )


def _deduplicate_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    source_df: DataFrame,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Deduplicate `df`, count each row's `copies`, and left join `lookup_df` on `key`.

    Duplicates share a join key, so one shuffle serves both the count and the join. Hot or null
    keys would skew that shuffle, so their rows are aggregated first and then use a salted join.
    """
    flagged_df = df.join(broadcast(find_hot_keys(df, key)), key, "left")
    is_skewed = col(key).isNull() | col("slices").isNotNull()
    regular_df = _count_duplicates_by_key(
        flagged_df.filter(~is_skewed).drop("slices"), key
    )
    skewed_df = _count_duplicates(flagged_df.filter(is_skewed).drop("slices"))
    return regular_df.join(hint_shuffle_join(lookup_df), key, "left").unionByName(
        join_skewed(
            skewed_df,
            lookup_df,
            key,
            "left",
            source=source_df,
            spread_by=salt_columns,
            census=df,
        )
    )


def _join_cases(desk: Desk, df: DataFrame) -> DataFrame:
    has_ended = is_set("closed_at") | is_set("cancelled_at")
    cases_df = deduplicate_cases(desk.cases, has_ended.alias("case_ended")).withColumn(
        "listed", lit(True)
    )
    return _deduplicate_and_join(df, cases_df, "case_id", desk.cases, df.columns)


def _failed_rows(table_audit: TableAudit) -> DataFrame:
    check_results = [
        struct(
            lit(name).alias("check_name"),
            failure_count.cast("bigint").alias("bad_rows"),
        )
        for name, failure_count in table_audit.failures.items()
    ]
    record_json = to_json(
        struct(*SCHEMAS[table_audit.table].names),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    return (
        table_audit.rows.select("*", inline(array(*check_results)))
        .filter(col("bad_rows") > 0)
        .select(
            "check_name",
            lit(table_audit.table).alias("source_table"),
            record_json.alias("record"),
            "bad_rows",
        )
    )


def _row_counts_by_check(desk: Desk, table_audit: TableAudit) -> DataFrame:
    total_df = desk.table(table_audit.table).agg(count("*").alias("all_rows"))
    return total_df.select(
        explode(lit(list(table_audit.failures))).alias("check_name"), "all_rows"
    )
