"""Declared schemas of the input tables.

Timestamps are in the desk's local time, except `updated_at` and `assigned_at`, which are UTC.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # One row per customer case. Rows that share a case_id are exact duplicates.
    "wf_cases": _build_schema(
        case_id=ID,
        process_id=TEXT,
        complement_id=ID,
        customer_code=TEXT,
        customer_name=TEXT,
        opened_at=TIME,
        due_at=TIME,
        closed_at=TIME,
        cancelled_at=TIME,
        opening_text=TEXT,
    ),
    # One row per workflow step of a case; no primary key.
    "wf_activities": _build_schema(
        case_id=ID,
        type_id=ID,
        agent_id=ID,
        description=TEXT,
        started_at=TIME,
        due_at=TIME,
        finished_at=TIME,
        closing_note=TEXT,
        updated_at=TIME,
    ),
    # One row per form field of a case; no primary key.
    "case_fields": _build_schema(
        case_id=ID, process_id=TEXT, control_id=TEXT, field_value=TEXT
    ),
    # Call-centre requests; a request may have multiple rows.
    "crm_requests": _build_schema(
        request_id=ID,
        customer_code=TEXT,
        reason=TEXT,
        opened_at=TIME,
        closed_at=TIME,
        sla_exit_at=TIME,
    ),
    # Insured people and companies, with one row per current or past plan.
    "beneficiaries": _build_schema(
        customer_code=TEXT,
        member_name=TEXT,
        plan_name=TEXT,
        kinship=TEXT,
        member_type=TEXT,
        joined_on=DATE,
        left_on=DATE,
    ),
    # Case-to-analyst assignments; one row per case_id.
    "anchors": _build_schema(
        case_id=ID,
        analyst=TEXT,
        route_group=TEXT,
        phase=TEXT,
        origin=TEXT,
        assigned_at=TIME,
        updated_at=TIME,
        reason=TEXT,
        profile=TEXT,
    ),
    # One row per registration of a clinic, laboratory or doctor; a higher provider_id is newer.
    "providers": _build_schema(
        provider_id=ID,
        provider_code=TEXT,
        provider_group=TEXT,
        state_code=TEXT,
        link_type=TEXT,
        removed_on=DATE,
    ),
    # Customer follow-up messages on a case. Rows that share a message_id are exact duplicates.
    "case_messages": _build_schema(message_id=ID, case_id=ID, sent_at=TIME, body=TEXT),
    # Manually entered mapping of analysts to route groups; a full snapshot per load.
    "roster": _build_schema(
        loaded_on=DATE, route_group=TEXT, analyst=TEXT, status=TEXT
    ),
    # Lookup tables, each with its first column as the primary key.
    "agents": _build_schema(agent_id=ID, agent_name=TEXT, email=TEXT),
    "activity_types": _build_schema(type_id=ID, process_id=TEXT, work_group=TEXT),
    "processes": _build_schema(
        process_id=TEXT,
        process_name=TEXT,
        own_route=FLAG,
        in_scope=FLAG,
        card_group=TEXT,
    ),
    "complements": _build_schema(complement_id=ID, complement_name=TEXT),
    # Non-working days; may contain duplicate dates.
    "holidays": _build_schema(holiday=DATE, holiday_name=TEXT),
}

# Tables required by a scheduled run.
RUN_TABLES = tuple(
    name for name in SCHEMAS if name not in ("providers", "case_messages")
)


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Describe each declared column that is missing or has the wrong type. Extras are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[table]:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected}"
            )
    return errors
