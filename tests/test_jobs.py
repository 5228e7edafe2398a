"""Test jobs as a scheduler runs them: interruptions, restarts and downstream output files."""

import csv
import json
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from casedesk.cli import main
from casedesk.jobs import audit
from casedesk.plans import queries
from casedesk.settings import DEFAULTS
from casedesk.statements import build_statement
from tests.building import step, write_tables
from tests.comparing import assert_matches_sql

NOW_OPTION = ["--now", DEFAULTS.now.isoformat()]


def read_file_contents(folder: str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(folder).iterdir()}


def read_rows_in_file_order(folder: str) -> list[dict]:
    files = sorted(Path(folder).glob("part-*"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    folder = write_tables(tmp_path)
    pq.write_table(
        pa.table({"agent_id": ["1"], "agent_name": ["A"]}), tmp_path / "agents.parquet"
    )
    with pytest.raises(
        audit.SchemaMismatch, match="agent_id is string.*email is missing"
    ):
        audit.validate_input_schemas(spark, folder)


def test_cli_lists_queries_and_writes_results(spark, messy_folder, tmp_path, capsys):
    main(["list"])
    assert "case_deadlines: " in capsys.readouterr().out
    output = str(tmp_path / "rows")
    main(
        [
            "query",
            "case_deadlines",
            "--input",
            messy_folder,
            "--output",
            output,
            *NOW_OPTION,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output), build_statement("case_deadlines"), messy_folder
    )
