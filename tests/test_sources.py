"""Test input readers, scratch space and stored tables."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from casedesk import Desk, Settings
from casedesk.sources import stored
from casedesk.sources.files import create_marker, exists, read_marker
from casedesk.sources.schemas import SCHEMAS
from casedesk.sources.scratch import materialize, scratch_folder, workspace
from casedesk.sources.stored import StoredTable
from tests.comparing import collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table, oddly named"))


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, table):
    table.append(spark.range(100, 101), "lost")
    table.replace(spark.range(2), "base")
    snapshot_df = table.read()
    table.append(spark.range(2, 3), "more")
    assert collect_sorted(StoredTable(spark, table.path).read()) == [(0,), (1,), (2,)]
    assert collect_sorted(table.read_step("more")) == [(2,)]
    assert collect_sorted(snapshot_df) == [(0,), (1,)]


def test_append_is_idempotent_per_step(spark, table):
    table.append(spark.range(1), "step")
    table.append(spark.range(5), "step")
    assert collect_sorted(table.read()) == [(0,)]


def test_commit_history_is_pruned_and_reader_sees_new_writes(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "RECENT_WRITES", 2)
    reader = StoredTable(spark, table.path)
    for i in range(6):
        table.replace(spark.range(i), f"version-{i}")
    assert reader.steps() == ["version-4", "version-5"]
    for i in range(3):
        table.append(spark.range(1), f"more-{i}")
    assert len(reader.steps()) == 4 and reader.read().count() == 8


def test_marker_cannot_be_overwritten(spark, tmp_path):
    create_marker(spark, str(tmp_path / "marker"), "ação")
    with pytest.raises(FileExistsError):
        create_marker(spark, str(tmp_path / "marker"), "other")
    assert read_marker(spark, str(tmp_path / "marker")) == "ação"


def test_workspace_deletes_temp_files_and_keeps_materialized_results(spark):
    with workspace(spark, "trial") as store:
        temp_df = store(spark.range(3))
        temp_files = temp_df.inputFiles()
        materialized_df = materialize(temp_df, "result")
    assert temp_files and not any(exists(spark, file) for file in temp_files)
    assert materialized_df.count() == 3


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, table):
    table.replace(spark.range(2), "good")
    failing_df = spark.range(0, 8, 1, 4).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df, "next")
    assert not table.has("next") and collect_sorted(table.read()) == [(0,), (1,)]
    table.replace(spark.range(1), "next")
    assert collect_sorted(table.read()) == [(0,)]


def test_compaction_merges_files_and_preserves_rows(spark, table):
    table.replace(spark.range(0, 80, 1, 8), "scattered")
    table.compact("first")
    table.compact("second")
    assert len(table.read().inputFiles()) == 1 and not table.has("second")
    assert collect_sorted(table.read()) == [(i,) for i in range(80)]


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, table):
    assert StoredTable(spark, table.path, "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_rejects_path_traversal_in_step_name(spark, table):
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/"}, sparkContext=None
    )
    first_path = scratch_folder(session, "x")
    second_path = scratch_folder(session, "x")
    assert first_path != second_path and first_path.startswith(
        "hdfs://shared/casedesk-x-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_catalog_tables_are_conformed_to_declared_schema(spark):
    df = spark.sql(
        "SELECT 'VACINAS' AS complement_name, 3 AS complement_id, 0 AS extra"
    )
    df.createOrReplaceGlobalTempView("complements")
    complements_df = Desk.from_catalog(spark, "global_temp").complements
    assert complements_df.schema.simpleString() == SCHEMAS["complements"].simpleString()
    assert collect_sorted(complements_df) == [(3, "VACINAS")]


def test_today_is_the_local_date():
    settings = Settings(now=datetime(2026, 6, 11, 1))
    assert settings.local_now == datetime(2026, 6, 10, 22) and settings.today == date(
        2026, 6, 10
    )
    assert (
        Settings(now=datetime.fromisoformat("2026-06-10T22:00-03:00")).utc_now
        == settings.now
    )
