"""The input to every plan: the desk's tables and the run settings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from casedesk.settings import DEFAULTS, Settings
from casedesk.sources.schemas import SCHEMAS


def table_path(input_dir: str, table_name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return f"{input_dir}/{table_name}.parquet"


def _table_property(name: str) -> property:
    return property(
        lambda desk: desk.table(name), doc=f"The rows of {name}, as stored."
    )


@dataclass(frozen=True)
class Desk:
    """The desk's tables, loaded lazily by name through the `table` callable.

    `origin` is the source directory or catalog namespace. `facts` holds the output of
    `plans.facts` if a run has materialized it; otherwise each plan computes the facts it needs.
    """

    spark: SparkSession
    table: Callable[[str], DataFrame]
    settings: Settings = DEFAULTS
    origin: str = ""
    facts: DataFrame | None = None

    cases = _table_property("wf_cases")
    activities = _table_property("wf_activities")
    case_fields = _table_property("case_fields")
    crm_requests = _table_property("crm_requests")
    beneficiaries = _table_property("beneficiaries")
    anchors = _table_property("anchors")
    providers = _table_property("providers")
    messages = _table_property("case_messages")
    roster = _table_property("roster")
    agents = _table_property("agents")
    activity_types = _table_property("activity_types")
    processes = _table_property("processes")
    complements = _table_property("complements")
    holidays = _table_property("holidays")

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> Desk:
        """Read `<folder>/<table>.parquet` with the declared schemas."""

        @cache
        def read_table(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

        return cls(spark, read_table, settings, folder.rstrip("/"))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, settings: Settings = DEFAULTS
    ) -> Desk:
        """Read `<namespace>.<table>` from the session catalog, cast to the declared schemas."""

        @cache
        def read_table(name: str) -> DataFrame:
            schema = SCHEMAS[name]
            return spark.table(f"{namespace}.{name}").select(*schema.names).to(schema)

        return cls(spark, read_table, settings, namespace)

    def with_tables(self, **tables: DataFrame) -> Desk:
        """Return a copy with the given tables overridden, e.g. with anchors written by a job."""

        def read_table(name: str) -> DataFrame:
            return tables[name] if name in tables else self.table(name)

        return replace(self, table=read_table)
