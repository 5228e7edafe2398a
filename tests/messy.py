"""Generate a small desk dataset covering data quality issues and edge cases.

All names, codes and texts are synthetic, and many are deliberately malformed. Values are
sampled from short lists, so ties, collisions and boundary timestamps are frequent.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.building import DEPARTMENT, NOW, UNSET

PEOPLE = [
    "JOÃO SÁ",
    "ANA PEÑA",
    "BIA LUZ",
    "CAIO MÜLLER",
    "ÉRICA PAZ",
    "ZELINA TARVOQUE",
    "DUDA",
]
PROCESSES = [
    ("7717", "TRATAR NIP ASSISTENCIAL", True, True, "NIP"),
    ("7718", "Tratar Nip Não Assistencial", True, True, "NIP"),
    ("6298", "OUVIDORIA DO CLIENTE", True, True, "OUVIDORIA"),
    ("6299", "OUVIDORIA DO CLIENTE", False, True, "TOTAL"),
    ("7501", "CONSUMIDOR ÓRG.GOV", False, True, "DEMAIS PROCESSOS"),
    ("7292", " ÓRGÃOS DE REPRESENTAÇÃO/MANIPULADOS", False, True, None),
    ("8201", "O gih-nip  JUDICIAL", False, True, "DEMAIS PROCESSOS"),
    ("0415", None, True, True, "NIP"),
    ("415", " ", False, True, None),
    ("4250", "ACORDO", True, False, "OUTRO"),
]
COMPLEMENTS = {1: "MARCAÇÃO", 2: "Marcacao ", 3: "VACINAS", 4: None, 5: "SEM EQUIPE"}
ROUTES = [name for _, name, *_ in PROCESSES[:3]] + ["MARCAÇÃO", "VACINAS"]
GROUPS = [DEPARTMENT, DEPARTMENT, "TESOURARIA", f"APOIO À {DEPARTMENT}", None]
STATUSES = ["Ativo"] * 5 + [
    "Pausado",
    "Redistribuir",
    "Redistribuir",
    "ativo ",
    "Férias",
    None,
]
CODES = [
    "123456789",
    "0123456789",
    "12345678901",
    "12345678902",
    "42",
    "0042",
    "",
    "000",
    "A-7",
]
TIMES = [
    NOW,
    NOW - timedelta(microseconds=1),
    NOW + timedelta(hours=13),
    NOW + timedelta(hours=37),
    datetime(2026, 6, 10),
    datetime(2026, 6, 4),
    datetime(2026, 6, 5, 23, 59, 59, 500_000),
    datetime(2026, 3, 8, 2, 30),
    datetime(2025, 1, 1),
    datetime(2023, 12, 29, 8),
    UNSET.replace(hour=7),
]
TEXTS = [
    "<p>Favor TRANSferir</p>",
    "REDESIGNAÇÃO",
    "a < b",
    "\t😟 &nbsp;",
    "<a\nb>×ª",
    'é "x"\r\n',
]
NOTES = [
    "<<BR>P>",
    "<P>OK</P>&NBSP;",
    "</U>;<B>X</B>",
    "NAO INFORMADO",
    "",
    "LONGA " * 30,
]
REASONS = [
    "NIP/RETORNO",
    "pós-nip (gih)",
    " Tratar  nipônico",
    "",
    "1ª ação judicial",
    "X\nouvidoria: y",
]
PLANS = ["BLACK", "x one", "STONE", "ONE_1", "ÉONE", "BÁSICO", "FAMÍLIA", "SÊNIOR"]
AMOUNTS = [
    "1.234,56",
    " 7 ",
    "",
    "-0,5",
    "1e3",
    "1,2,3",
    ".",
    "5\n",
    "00,00",
    "NAO INFORMADO",
]
PLACES = ["SP", " sp ", "São José", "SAO JOSE", "", "NAO INFORMADO"]
LOCATION_CONTROLS = {
    "7718": ["255", "309"],
    "6298": ["165", "166"],
    "6299": ["165", "166", "27"],
    "7501": ["145", "146"],
    "7717": ["27", "28"],
    "7292": ["2", "3"],
}
STANDING_CASE = 9


class MessyDeskGenerator:
    """Generate all tables deterministically from a single seed."""

    def __init__(self, seed: int, cases: int = 400):
        self.random = Random(seed)
        sparse_ids = [self.random.randrange(-(2**62), 2**62) for _ in range(cases // 4)]
        self.case_ids = [*range(1, cases - len(sparse_ids)), *sparse_ids]
        self.codes = CODES * 4 + [
            str(self.random.randrange(10**9)) for _ in range(cases // 3)
        ]

    def tables(self) -> dict[str, list[dict]]:
        """Return rows by table name, shuffled and with duplicates where the table allows them."""
        process_columns = (
            "process_id",
            "process_name",
            "own_route",
            "in_scope",
            "card_group",
        )
        process_ids = [process[0] for process in PROCESSES]
        activity_types = [
            (process_id, group) for process_id in process_ids for group in GROUPS
        ]
        activity_types += [(None, DEPARTMENT), ("999", "TESOURARIA")]
        names = [
            *PEOPLE,
            *map(self._respelt, PEOPLE),
            "NAO INFORMADO",
            "nao informado",
            "",
            None,
        ]
        n_cases = len(self.case_ids)
        holidays = [
            date(2026, 6, 5),
            date(2026, 6, 5),
            date(2026, 6, 6),
            date(2023, 12, 25),
        ]
        return {
            "processes": [dict(zip(process_columns, process)) for process in PROCESSES],
            "complements": [
                {"complement_id": key, "complement_name": name}
                for key, name in COMPLEMENTS.items()
            ],
            "activity_types": [
                {"type_id": key, "process_id": process_id, "work_group": group}
                for key, (process_id, group) in enumerate(activity_types)
            ],
            "agents": [
                {
                    "agent_id": key,
                    "agent_name": name,
                    "email": self._pick([f"{key}@x.example", ""]),
                }
                for key, name in enumerate(names)
            ],
            "holidays": [{"holiday": day} for day in holidays],
            "roster": self._with_copies([self._roster_row() for _ in range(220)]),
            "wf_cases": self._with_copies(
                [self._case(key) for key in self.case_ids[5:]]
            ),
            "wf_activities": self._with_copies(
                [
                    self._step(len(activity_types), len(names))
                    for _ in range(9 * n_cases)
                ]
            ),
            "case_fields": self._with_copies(
                [self._field() for _ in range(9 * n_cases)]
            ),
            "crm_requests": self._with_copies(
                [self._request() for _ in range(n_cases)]
            ),
            "beneficiaries": self._with_copies(
                [self._member() for _ in range(n_cases // 2)]
            ),
            "anchors": [self._anchor(key) for key in self.case_ids[::2]],
            "providers": [self._provider(key) for key in range(n_cases // 4)],
            "case_messages": self._with_copies(
                [self._message(key) for key in range(n_cases)]
            ),
        }

    def _pick(self, values, null_rate: float = 0.07):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def _time(self, unset_share: float = 0.0) -> datetime | None:
        if self.random.random() < unset_share:
            return UNSET.replace(hour=self.random.choice([0, 23]))
        aligned_time = NOW - timedelta(hours=36 * self.random.randrange(24))
        return self._pick([aligned_time, self.random.choice(TIMES)])

    def _respelt(self, name: str) -> str:
        unaccented = name.translate(str.maketrans("ÃÁÉÇ", "AAEC"))
        return self.random.choice(
            [name, name, name, f" {name}", name.lower(), unaccented]
        )

    def _name(self, names: list[str]) -> str | None:
        return self._pick([self._respelt(name) for name in names])

    def _case_id(self) -> int:
        return self.random.choice(
            [STANDING_CASE, *self.random.sample(self.case_ids, 2)]
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        return self.random.sample(rows, len(rows))

    def _roster_row(self) -> dict:
        return {
            "loaded_on": NOW.date()
            - timedelta(days=self.random.choice([1, 1, 2, 6, 7, 20])),
            "route_group": self._name(ROUTES),
            "analyst": self._name([*PEOPLE, "NAO INFORMADO"]),
            "status": self.random.choice(STATUSES),
        }

    def _case(self, case_id: int) -> dict:
        return {
            "case_id": case_id,
            "process_id": self._pick([*(process[0] for process in PROCESSES), "999"]),
            "complement_id": self._pick([1, 1, 3, *COMPLEMENTS, 99]),
            "customer_code": self._pick(self.codes),
            "customer_name": self._pick(PEOPLE),
            "opened_at": self._time(),
            "due_at": self._time(),
            "closed_at": self._time(unset_share=0.7),
            "cancelled_at": self._time(unset_share=0.9),
            "opening_text": self._pick(
                [" ".join(self.random.choices(TEXTS, k=2)), "", "ok"]
            ),
        }

    def _step(self, n_types: int, n_agents: int) -> dict:
        return {
            "case_id": self._case_id(),
            "type_id": self.random.randint(0, self.random.choice([11, n_types])),
            "agent_id": self._pick(range(n_agents + 1)),
            "description": self._pick(["ABERTURA", "Abertura", "TRIAGEM", "PARECER"]),
            "started_at": self._time(),
            "due_at": self._time(),
            "finished_at": self._time(unset_share=0.35),
            "closing_note": self._pick(NOTES),
            "updated_at": self._time(),
        }

    def _field(self) -> dict:
        process_id = self.random.choice(list(LOCATION_CONTROLS))
        location = (self.random.choice(LOCATION_CONTROLS[process_id]), PLACES)
        amount = (str(self.random.randint(901, 906)), AMOUNTS)
        patient = ("900", [f" {code}" for code in self.codes])
        ((control_id, values),) = self.random.choices(
            [location, amount, patient], [12, 8, 1]
        )
        return {
            "case_id": self._case_id(),
            "process_id": process_id,
            "control_id": control_id,
            "field_value": self._pick(values),
        }

    def _request(self) -> dict:
        return {
            "request_id": self.random.randint(-3, 12)
            * self.random.choice([1, 1_234_567, 10**8]),
            "customer_code": self._pick([CODES[0], *self.random.sample(self.codes, 2)]),
            "reason": self._name(REASONS),
            "opened_at": self._time(),
            "closed_at": self._time(unset_share=0.6),
            "sla_exit_at": self._time(unset_share=0.6),
        }

    def _member(self) -> dict:
        return {
            "customer_code": self.random.choice(self.codes),
            "member_name": self._pick(PEOPLE[:2], 0.3),
            "plan_name": self._pick(PLANS, 0.3),
            "kinship": self._pick(["NAO INFORMADO", "FILHO(A)"]),
            "member_type": self._pick(["TITULAR", "DEPENDENTE"]),
            "joined_on": self._pick([date(2020, 1, 1), date(2021, 1, 1)]),
            "left_on": self._pick([UNSET.date(), date(2025, 5, 5)]),
        }

    def _provider(self, provider_id: int) -> dict:
        return {
            "provider_id": provider_id,
            "provider_code": self._pick(self.codes),
            "provider_group": self._pick(["REDE SOL", " rede sol", "", " "], 0.2),
            "state_code": self._pick(PLACES),
            "link_type": self._pick(["CREDENCIADO", "PRÓPRIO"], 0.2),
            "removed_on": self._pick([UNSET.date(), date(2025, 5, 5)]),
        }

    def _message(self, message_id: int) -> dict:
        return {
            "message_id": message_id,
            "case_id": self._case_id(),
            "sent_at": self._time(),
            "body": self._pick([". ".join(self.random.choices(TEXTS, k=2)), ""]),
        }

    def _anchor(self, case_id: int) -> dict:
        return {
            "case_id": case_id,
            "analyst": self._name([*PEOPLE, "EX ANALISTA", " "]),
            "route_group": self._name(ROUTES),
            "phase": self._pick(["NOVO", "RETORNO", "REDISTRIBUICAO", "novo"], 0.2),
            "origin": self._pick(["RR_SAFE", "MANUAL"], 0.2),
            "assigned_at": self._time(),
            "updated_at": self._time(),
            "reason": self._pick(["Ajuste manual."], 0.5),
            "profile": self._pick(["EM OBSERVAÇÃO"], 0.5),
        }
