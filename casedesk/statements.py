"""Reference DuckDB SQL statements for validating query results independently.

Each statement is in the `sql` directory next to its query. Two header comments declare
dependencies: `-- uses: a, b` lists the statements it reads as CTEs, and `-- anchors: c` overrides
the anchors table with the result of statement c, for both the statement and its dependencies.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Check whether a query has a reference statement. Estimates and predictions do not."""
    return name in SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, inlining dependencies as CTEs."""
    sql = _build_select(_collect_ctes(name, {}), _read_sql(name))
    if anchors := _parse_header_field(name, "anchors"):
        sql = _build_select({"anchors": f"SELECT * FROM {name}_anchors"}, sql)
        sql = _build_select({f"{name}_anchors": build_statement(*anchors)}, sql)
    return sql


def _build_select(ctes: dict[str, str], body: str) -> str:
    cte_clause = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_clause}\nSELECT * FROM (\n{body}\n)" if cte_clause else body


def _collect_ctes(name: str, ctes: dict[str, str]) -> dict[str, str]:
    for dependency in _parse_header_field(name, "uses"):
        if dependency in ctes:
            continue
        if _parse_header_field(dependency, "anchors"):
            ctes[dependency] = build_statement(dependency)
        else:
            _collect_ctes(dependency, ctes)
            ctes[dependency] = _read_sql(dependency)
    return ctes


def _parse_header_field(name: str, field: str) -> list[str]:
    lines = re.findall(rf"^-- {field}: (.+)$", _read_sql(name), flags=re.MULTILINE)
    return [value for line in lines for value in line.split(", ")]


def _read_sql(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8").strip()
