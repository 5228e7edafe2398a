"""Test case assignment on a dataset small enough to verify by hand. All names are synthetic."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from casedesk import Settings
from casedesk.jobs import assign
from casedesk.jobs.run import Run
from casedesk.plans import queries
from casedesk.settings import DEFAULTS
from tests.building import DEPARTMENT, make_case, step
from tests.comparing import assert_same_rows, collect_sorted

EARLIER = datetime(2026, 5, 1, 12)
STATUSES = {"ANA": "Ativo", "BIA": "Ativo", "CAIO": "Pausado", "DUDA": "Redistribuir"}
TABLES = {
    "processes": [
        {"process_id": "1", "process_name": "AÇÃO", "own_route": True, "in_scope": True}
    ],
    "activity_types": [{"type_id": 1, "process_id": "1", "work_group": DEPARTMENT}],
    "agents": [
        {"agent_id": 1, "agent_name": " ana"},
        {"agent_id": 3, "agent_name": "CAIO"},
    ],
    "roster": [
        {
            "loaded_on": date(2026, 6, 9),
            "route_group": "AÇÃO",
            "analyst": name,
            "status": status,
        }
        for name, status in STATUSES.items()
    ],
    "wf_cases": [make_case(case_id) for case_id in (1, 2, 3, 3, 4, 5, 6)],
    "wf_activities": [
        step(1, agent_id=3, finished_at=EARLIER),
        *(step(case_id, agent_id=1) for case_id in (1, 2)),
        *(step(case_id) for case_id in (3, 4, 5, 6)),
    ],
    "anchors": [
        {
            "case_id": 6,
            "analyst": "duda",
            "route_group": "acao",
            "assigned_at": EARLIER,
        },
        {"case_id": 7, "analyst": "BIA", "route_group": "AÇÃO"},
    ],
}
EXPECTED = [
    (1, "CAIO", "RETORNO_DIRECT"),
    (2, " ana", "AGENTE_ATUAL_FLOW"),
    (3, "BIA", "RR_LEASTLOAD_NORM"),
    (4, "ANA", "RR_LEASTLOAD_NORM"),
    (5, "BIA", "RR_LEASTLOAD_NORM"),
    (6, "ANA", "RR_SAFE"),
    (7, "BIA", None),
]


def collect_assignments(run: Run) -> list[tuple]:
    return collect_sorted(run.anchors.read().select("case_id", "analyst", "origin"))


def test_stages_read_previous_stage_output_and_rerun_is_idempotent(make_desk, tmp_path):
    run = Run(make_desk(**TABLES), str(tmp_path))
    assign.assign(run)
    assert collect_assignments(run) == EXPECTED
    anchors = {row.case_id: row for row in run.anchors.read().collect()}
    assert (
        anchors[3].reason
        == "Recebeu a mais em NOVO por menor carga: tinha 0 vs média 0.5"
    )
    assert (anchors[6].assigned_at, anchors[6].updated_at) == (
        EARLIER,
        DEFAULTS.utc_now,
    )

    rerun = Run(
        make_desk(Settings(now=DEFAULTS.now + timedelta(hours=1)), **TABLES),
        str(tmp_path),
    )
    assign.assign(rerun)
    assert_same_rows(rerun.anchors.read().collect(), anchors.values())


@pytest.mark.parametrize("stage", assign.INSERTING_STAGES)
def test_restart_after_any_stage_matches_uninterrupted_run(make_desk, tmp_path, stage):
    desk = make_desk(**TABLES)
    assign.run_insert_stages(Run(desk, str(tmp_path)), stage)
    restarted_run = Run(desk, str(tmp_path))
    assign.assign(restarted_run)
    assert collect_assignments(restarted_run) == EXPECTED


def test_load_balancing_matches_sequential_least_loaded_assignment(
    spark, sample_folder
):
    loads_by_route = defaultdict(dict)
    for row in queries.analyst_load(spark, sample_folder).collect():
        loads_by_route[row.route_key][row.analyst] = row.open_load
    expected = []
    for case in (
        queries.waiting_cases(spark, sample_folder).orderBy("queue_pos").collect()
    ):
        if analyst_loads := loads_by_route[case.route_key]:
            _, analyst = min((load, name) for name, load in analyst_loads.items())
            analyst_loads[analyst] += 1
            expected.append(
                (case.case_id, case.route_key, analyst, analyst_loads[analyst])
            )
    assert_same_rows(queries.level_assignment(spark, sample_folder).collect(), expected)
