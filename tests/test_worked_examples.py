"""Test precedence, ties and nulls against hand-computed rows. All names and codes are synthetic."""

from datetime import date, datetime

import pytest

from casedesk import Desk
from casedesk.analytics.plan_rates import complaint_rate_by_plan
from casedesk.analytics.staffing import status_at_assignment
from casedesk.plans import cases, deadlines, handover, queries, steps
from tests.building import DEPARTMENT, NOW, UNSET, make_case, step, write_tables
from tests.comparing import collect_sorted

FIRST = datetime(2026, 5, 1, 8, 5)
SECOND = datetime(2026, 5, 2, 17, 30)
ANA, BIA, CAIO, DUDA = 1, 2, 3, 4
STAFF = {ANA: ("ANA", "Ativo"), BIA: ("BIA", "Ativo"), CAIO: ("CAIO", "Pausado")}
STAFF[DUDA] = ("DUDA", "Redistribuir")

# Cases assigned to Ana: case_id -> ([(agent_id, finished_at), ...], customer_code).
HISTORIES = {
    1: ([], "01"),
    2: ([(ANA, FIRST)], "2"),
    3: ([(ANA, UNSET)], "3"),
    4: ([(ANA, FIRST), (BIA, SECOND)], "4"),
    5: ([(BIA, UNSET)], "5"),
    6: ([(ANA, FIRST), (DUDA, SECOND)], None),
    7: ([(DUDA, SECOND)], None),
    8: ([(ANA, UNSET), (DUDA, SECOND)], None),
    9: ([(CAIO, SECOND)], None),
    10: ([(ANA, FIRST), (BIA, FIRST)], None),
}


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    history_steps = [
        step(case_id, agent_id=agent_id, finished_at=finished_at)
        for case_id, (history, _) in HISTORIES.items()
        for agent_id, finished_at in history
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        processes=table("process_id process_name in_scope", ("1", "NIP GERAL", True)),
        activity_types=table("type_id process_id work_group", (1, "1", DEPARTMENT)),
        agents=table(
            "agent_id agent_name", *((key, name) for key, (name, _) in STAFF.items())
        ),
        roster=table(
            "loaded_on route_group analyst status",
            *((NOW.date(), "nip geral ", *analyst) for analyst in STAFF.values()),
        ),
        wf_cases=[
            make_case(
                case_id,
                process_id="1",
                customer_code=code,
                due_at=FIRST if case_id < 4 else None,
            )
            for case_id, (_, code) in HISTORIES.items()
        ],
        wf_activities=[*history_steps, *map(step, HISTORIES)],
        anchors=table("case_id analyst", *((case_id, "Ana") for case_id in HISTORIES)),
        beneficiaries=table(
            "customer_code plan_name", ("01", "x-One"), ("2", "STONE"), ("03", "ONE")
        ),
        crm_requests=table(
            "request_id customer_code reason closed_at sla_exit_at",
            (1, "01", "judicial", None, None),
            (2, "2", "EXTRAJUDICIAL", None, None),
            (9, "4", "nip: prazo", None, None),
            (10, "4", "nip: prazo", None, None),
            (10, "4", "nip: prazo", UNSET, UNSET),
            (5, "4", "boleto", UNSET, None),
            (6, "5", "nipônico", None, None),
        ),
    )


@pytest.fixture
def desk(spark, folder):
    return Desk.from_folder(spark, folder)


def test_phase_precedence_is_redistributed_then_shared_then_returning(desk):
    assert [row[2:] for row in collect_sorted(handover.phase_precedence(desk))] == [
        (False, False, False, "🆕 Novo", None),
        (False, False, True, "↩️ Retorno", None),
        (False, False, True, "↩️ Retorno", None),
        (False, True, True, "⚠️ Demanda Compartilhada", None),
        (False, True, False, "⚠️ Demanda Compartilhada", None),
        (True, False, True, "🔄 Redistribuição", "DUDA"),
        (True, False, False, "🔄 Redistribuição", "DUDA"),
        (True, False, True, "🔄 Redistribuição", "DUDA"),
        (False, False, False, "🆕 Novo", None),
        (False, True, True, "⚠️ Demanda Compartilhada", None),
    ]


def test_handover_note_for_each_phase_with_and_without_finish_time(desk):
    prefix = "🤖 Atividade finalizada pela última vez pelo analista"
    advice = handover.SHARED_CASE_ADVICE
    assert dict(handover.handover_note(desk).collect()) == {
        1: None,
        2: f"{prefix} em 01/05/2026 08:05",
        3: "🤖 Atividade assumida pelo analista em 01/06/2026",
        4: f"🤖 O analista BIA fechou pela última vez em 02/05/2026 17:30. {advice}",
        5: f"🤖 O analista BIA assumiu sua demanda.{advice}",
        6: f"{prefix} substituído DUDA em 01/05/2026 08:05",
        7: f"{prefix} substituído DUDA em 02/05/2026 17:30",
        8: f"{prefix} substituído DUDA em DATA/HORA NÃO ENCONTRADAS",
        9: None,
        10: f"🤖 O analista BIA fechou pela última vez em 01/05/2026 08:05. {advice}",
    }


def test_late_closure_is_attributed_to_first_step_finished_after_due_date(make_desk):
    work_groups = [f"APOIO À {DEPARTMENT}", "TESOURARIA", None]
    types = [(key, "1", group) for key, group in enumerate(work_groups, 1)] + [
        (0, "2", DEPARTMENT)
    ]
    overdue_fields = {"opened_at": datetime(2025, 1, 1), "due_at": FIRST}
    step_rows = [
        (1, 2, FIRST.replace(hour=23)),
        (1, 1, SECOND),
        (2, 3, SECOND),
        (2, 2, SECOND),
    ]
    step_rows += [
        (3, 0, SECOND),
        (3, 3, NOW),
        *((case_id, 1, SECOND) for case_id in (4, 5, 6)),
    ]
    desk = make_desk(
        processes=table("process_id process_name", ("1", "MANIPULADOS"), ("2", "nip")),
        activity_types=table("type_id process_id work_group", *types),
        wf_cases=[
            *(
                make_case(case_id, **overdue_fields, closed_at=NOW)
                for case_id in (1, 2, 3)
            ),
            make_case(4, **overdue_fields, cancelled_at=NOW),
            make_case(5, opened_at=datetime(2024, 12, 31), due_at=FIRST),
            make_case(6, opened_at=FIRST),
        ],
        wf_activities=[
            step(case_id, type_id, finished_at=ts) for case_id, type_id, ts in step_rows
        ],
    )
    assert collect_sorted(deadlines.late_closures(desk)) == [
        (1, SECOND, work_groups[0], "SIM - GESTAO DE REDE NACIONAL"),
        (2, SECOND, "TESOURARIA", "NÃO - TESOURARIA"),
        (3, NOW, None, ""),
    ]


def test_case_and_step_status_labels(make_desk):
    desk = make_desk(
        wf_cases=[
            *[make_case(1, closed_at=FIRST)] * 2,
            make_case(2, cancelled_at=NOW),
            make_case(3, closed_at=None),
        ],
        wf_activities=[
            *map(step, (1, 1, 3)),
            step(2, finished_at=None),
            step(4, finished_at=NOW),
        ],
    )
    assert collect_sorted(cases.case_status(desk)) == [
        (1, "FECHADO", FIRST.date(), "08:05"),
        (2, "CANCELADO", None, None),
        (3, None, None, None),
    ]
    assert [row[-2:] for row in collect_sorted(steps.activity_status(desk))] == [
        *[("ABERTO", "FECHADO")] * 2,
        ("FECHADO", "ABERTO"),
        ("ABERTO", "FECHADO"),
        ("FECHADO", None),
    ]


def test_case_providers_uses_latest_registration(make_desk):
    desk = make_desk(
        wf_cases=[
            make_case(n, customer_code=code)
            for n, code in enumerate(["7", "8", "07", None])
        ],
        providers=table(
            "provider_id provider_code provider_group state_code",
            (1, "7", "REDE SOL", "SP"),
            (2, "7", "", None),
            (3, "8", " ", "BA"),
            (4, None, "X", "RJ"),
        ),
    )
    assert [row[1:4] for row in collect_sorted(cases.case_providers(desk))] == [
        (2, "DEMAIS", None),
        (3, " ", "BA"),
        *[(None, "DEMAIS", None)] * 2,
    ]


def test_members_are_counted_by_plan_as_of_month_start(make_desk):
    desk = make_desk(
        processes=table("process_id card_group", ("1", "NIP")),
        beneficiaries=table(
            "customer_code plan_name joined_on left_on",
            ("7", "A", date(2026, 4, 1), None),
            ("007", "B", date(2026, 4, 2), date(2026, 6, 1)),
            ("8", "B", date(2026, 5, 1), date(2026, 6, 2)),
            ("9", None, date(2026, 6, 1), UNSET.date()),
            ("00", "A", date(2020, 1, 1), None),
            ("10", "A", UNSET.date(), None),
        ),
        wf_cases=[
            *[make_case(1, customer_code="07", opened_at=FIRST, process_id="1")] * 2,
            make_case(2, customer_code="8", opened_at=SECOND),
            make_case(3, customer_code="8", opened_at=SECOND, cancelled_at=NOW),
            make_case(4, customer_code="7", opened_at=NOW),
        ],
    )
    assert collect_sorted(complaint_rate_by_plan(desk)) == [
        (date(2026, 4, 1), "A", 1, 0, 0, 0, 0),
        (date(2026, 5, 1), "B", 2, 2, 1, 10_000, 5000),
        (date(2026, 6, 1), "B", 1, 0, 0, 0, 0),
        (date(2026, 6, 1), "NAO INFORMADO", 1, 0, 0, 0, 0),
    ]


def test_roster_date_with_mistyped_year_is_treated_as_regular_load(make_desk):
    load_dates = [date(26, 5, 1), date(2026, 5, 2), date(9026, 5, 3)]
    desk = make_desk(
        roster=table("loaded_on", *zip(load_dates)),
        anchors=table("case_id assigned_at", (1, FIRST), (2, SECOND), (3, None)),
    )
    assert [row[2] for row in collect_sorted(status_at_assignment(desk))] == [
        *load_dates[:2],
        None,
    ]
