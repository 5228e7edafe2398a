"""Helpers for building test rows and writing them as small input datasets."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from casedesk.settings import DEFAULTS
from casedesk.sources.desk import table_path
from casedesk.sources.schemas import SCHEMAS

UNSET = datetime(1900, 1, 1)
NOW = DEFAULTS.local_now
DEPARTMENT = DEFAULTS.department


def write_rows(path: Path | str, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to one Parquet file with the table's schema; omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder` and return its path; omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(table_path(str(folder), table), table, tables.get(table, []))
    return str(folder)


def make_case(case_id: int, **overrides) -> dict:
    """Build a case row that is open by default."""
    return {"case_id": case_id, "closed_at": UNSET, "cancelled_at": UNSET, **overrides}


def step(case_id: int, type_id: int = 1, **overrides) -> dict:
    """Build a work step row that is open by default."""
    defaults = {
        "description": "TRIAGEM",
        "started_at": datetime(2026, 6, 1),
        "finished_at": UNSET,
    }
    return {"case_id": case_id, "type_id": type_id, **defaults, **overrides}
