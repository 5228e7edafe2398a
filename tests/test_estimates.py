"""Compare estimates against exact values computed row by row in Python."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from random import Random

import pytest

from casedesk.analytics import estimates, queries
from tests.building import UNSET, make_case, step


def is_timestamp_set(timestamp: datetime | None) -> bool:
    return timestamp is not None and timestamp.date() != UNSET.date()


def test_approx_distinct_customers_is_within_five_percent(make_desk, messy_tables):
    extra_cases = [
        make_case(
            10_000 + i,
            process_id=str(i % 2),
            customer_code=str(i % 45_001),
            opened_at=datetime(2026, 1 + i % 3, 1),
        )
        for i in range(90_000)
    ]
    cases = messy_tables["wf_cases"] + extra_cases
    customers_by_group = defaultdict(set)
    for row in cases:
        key = (row["customer_code"] or "").lstrip("0")
        if key and row["process_id"] and is_timestamp_set(row["opened_at"]):
            month = f"{row['opened_at']:%Y-%m}"
            groups = product([row["process_id"], "TOTAL"], [month, "TOTAL"])
            for grain, group in zip(["BOTH", "PROCESS", "MONTH", "ALL"], groups):
                customers_by_group[grain, *group].add(key)
    result = estimates.approx_distinct_customers(make_desk(wf_cases=cases)).collect()
    assert sorted(row[:3] for row in result) == sorted(customers_by_group)
    for row in result:
        assert row.customers == pytest.approx(
            len(customers_by_group[row[:3]]), rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(make_desk, messy_tables):
    start = datetime(2026, 6, 1)
    extra_steps = [
        step(1, 0, finished_at=start + timedelta(seconds=n * n / 7))
        for n in range(20_000)
    ]
    steps = messy_tables["wf_activities"] + extra_steps + [extra_steps[-1]] * 10_000
    types_by_id = {row["type_id"]: row for row in messy_tables["activity_types"]}
    durations_by_group = defaultdict(list)
    for row in map(dict, {tuple(activity.items()) for activity in steps}):
        activity_type = types_by_id.get(row["type_id"], {})
        group = activity_type.get("work_group"), activity_type.get("process_id")
        has_timestamps = is_timestamp_set(row["started_at"]) and is_timestamp_set(
            row["finished_at"]
        )
        if (
            all(group)
            and has_timestamps
            and row["description"] not in (None, "ABERTURA")
        ):
            if (
                seconds := (row["finished_at"] - row["started_at"])
                // timedelta(seconds=1)
            ) >= 0:
                durations_by_group[group].append(seconds)
    desk = make_desk(wf_activities=steps, activity_types=list(types_by_id.values()))
    result = estimates.approx_handling_quantiles(desk).collect()
    assert sorted(row[:2] for row in result) == sorted(durations_by_group)
    for row in result:
        durations = sorted(durations_by_group[row[:2]])
        assert row.steps_done == len(durations)
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(durations)), 1)
            assert (
                row[name]
                in durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(durations))
                ]
            )


def test_frequent_callers_are_found_when_keys_outnumber_counters(make_desk):
    codes = (
        [str(code) for code in range(1000, 101_000)] + ["000"] * 900 + ["07"] * 20_000
    )
    codes += [str(code) for code in range(10, 50) for _ in range(code * 10)]
    Random(4).shuffle(codes)
    exact_counts = Counter(code.lstrip("0") or "0" for code in codes)
    desk = make_desk(
        crm_requests=[{"request_id": 1, "customer_code": c} for c in [*codes, None]]
    )
    repartitioned_desk = desk.with_tables(crm_requests=desk.crm_requests.repartition(5))
    approx_counts = dict(
        estimates.approx_frequent_callers(repartitioned_desk).collect()
    )
    tolerance = 0.001 * len(codes)
    assert {
        key for key, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= tolerance
            and abs(estimate - exact_counts[key]) <= tolerance
        )


def test_remaining_steps_satisfy_markov_chain_equation(
    large, messy_folder, messy_tables
):
    closed_case_ids = {
        row["case_id"]
        for row in messy_tables["wf_cases"]
        if is_timestamp_set(row["closed_at"])
        and row["cancelled_at"]
        and not is_timestamp_set(row["cancelled_at"])
    }
    paths = defaultdict(set)
    successors = defaultdict(list)
    for row in messy_tables["wf_activities"]:
        if row["case_id"] in closed_case_ids and is_timestamp_set(row["started_at"]):
            paths[row["case_id"]].add((row["started_at"], row["type_id"]))
    for path in paths.values():
        type_ids = [type_id for _, type_id in sorted(path)]
        for type_id, successor in zip(type_ids, [*type_ids[1:], None]):
            successors[type_id].append(successor)
    result = queries.expected_remaining_steps(large, messy_folder).collect()
    remaining = {row.type_id: row.remaining_steps for row in result}
    assert sorted(row.type_id for row in result) == sorted(successors)
    for type_id, visits, steps in result:
        total_steps = sum(
            1 + remaining[next_id]
            for next_id in successors[type_id]
            if next_id is not None
        )
        assert visits == len(successors[type_id]) and steps == pytest.approx(
            total_steps / visits
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_distinct_customers,
        queries.approx_handling_quantiles,
        queries.approx_frequent_callers,
        queries.expected_remaining_steps,
    ],
)
def test_estimates_return_no_rows_for_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
