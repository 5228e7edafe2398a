"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from casedesk import Desk
from casedesk.analytics import queries as analytics
from casedesk.catalogue import QUERIES
from casedesk.plans import queries
from casedesk.plans.worklist import open_worklist
from casedesk.sources.schemas import SCHEMAS

CORE_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]
ANALYTICS_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == analytics.__name__
]
LARGE_TABLES_PATTERN = re.compile(
    "wf_cases|wf_activities|case_fields|crm_requests|beneficiaries|anchors|providers"
)


@pytest.fixture
def plan_of(large, sample_folder, capsys):
    large.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        QUERIES[name](large, sample_folder).explain()
        return capsys.readouterr().out

    return explain


def find_scans_with_ancestors(plan: str):
    """Yield each file scan in the explain output with its ancestor operators, nearest first."""
    ancestors: list[tuple[int, str]] = []
    for line in plan.splitlines():
        if operator := line.lstrip(" :+-"):
            depth = len(line) - len(operator)
            ancestors = [(level, text) for level, text in ancestors if level < depth]
            if operator.startswith("FileScan"):
                yield operator, [text for _, text in reversed(ancestors)]
            ancestors.append((depth, operator))


@pytest.mark.parametrize("name", CORE_QUERY_NAMES + ANALYTICS_QUERY_NAMES)
def test_plans_avoid_non_equi_joins_python_udfs_and_unbounded_broadcasts(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    # Broadcast size is bounded by the hot-key limit or a join to the roster's route/analyst pairs.
    size_bound_pattern = re.compile(
        r"TakeOrderedAndProject|Join \[route_key#\d+, analyst_key.*LeftOuter"
    )
    for scan, ancestors in find_scans_with_ancestors(plan):
        if LARGE_TABLES_PATTERN.search(scan):
            for operator in ancestors:
                if size_bound_pattern.search(operator):
                    break
                assert not operator.startswith("BroadcastExchange"), scan


@pytest.mark.parametrize("name", CORE_QUERY_NAMES)
def test_first_shuffle_is_preaggregated_or_spreads_hot_keys(plan_of, name):
    # Including the salt or finish time in the shuffle key spreads a hot case across partitions.
    skew_safe_pattern = re.compile(r"hashpartitioning\(\w+#\w+, (_slice|finished_at)#")
    for scan, ancestors in find_scans_with_ancestors(plan_of(name)):
        if re.search("wf_activities|case_fields|crm_requests|wf_cases", scan):
            before_exchange, exchange, after_exchange = "\n".join(ancestors).partition(
                "Exchange "
            )
            preaggregated = re.search("Aggregate|WindowGroupLimit", before_exchange)
            assert (
                not exchange or preaggregated or skew_safe_pattern.match(after_exchange)
            ), scan


def test_last_finisher_does_not_preaggregate_by_finish_time(plan_of):
    for scan, ancestors in find_scans_with_ancestors(plan_of("last_finisher")):
        before_exchange = "\n".join(ancestors).partition("Exchange ")[0]
        assert not re.search(
            r"Aggregate\(keys?=\[case_id#\w+, finished_at", before_exchange
        ), scan


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    scan = next(
        scan for scan, _ in find_scans_with_ancestors(plan_of("current_activity"))
    )
    assert "closing_note" not in scan and "LessThan(finished_at,1900-01-02" in scan
    assert "opening_text" not in plan_of("open_worklist")


def test_worklist_avoids_shuffle_when_tables_are_bucketed_by_case(
    large, messy_folder, capsys
):
    file_desk = Desk.from_folder(large, messy_folder)
    for name, schema in SCHEMAS.items():
        writer = file_desk.table(name).write
        (
            writer.bucketBy(4, "case_id") if "case_id" in schema.names else writer
        ).saveAsTable(name)
    worklist_df = open_worklist(Desk.from_catalog(large, "default"))
    worklist_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert worklist_df.count() == open_worklist(file_desk).count()
