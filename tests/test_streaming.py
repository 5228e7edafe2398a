"""Tests for streaming jobs that are interrupted before a commit and restarted with new input."""

import time
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from casedesk import Desk
from casedesk.sources.streams import read_landing_stream, replayed
from casedesk.statements import build_statement
from casedesk.streaming import queries, running
from casedesk.streaming.calls import track_call_bursts
from casedesk.streaming.cases import deal_arriving_cases, keep_deadline_card
from casedesk.streaming.running import StreamSetup, UpsertTable
from casedesk.streaming.steps import (
    count_hourly_closures,
    raise_late_alerts,
    track_case_state,
)
from tests.building import DEPARTMENT, NOW, make_case, step, write_rows
from tests.comparing import assert_matches_sql, collect_sorted
from tests.sessions import recorded_scans

JOBS = {
    "stream_case_state": (track_case_state, ["wf_activities"]),
    "stream_hourly_closures": (count_hourly_closures, ["wf_activities"]),
    "stream_late_alerts": (raise_late_alerts, ["wf_cases", "wf_activities"]),
    "stream_deadline_card": (keep_deadline_card, ["wf_cases"]),
    "stream_call_bursts": (lambda _, *args: track_call_bursts(*args), ["crm_requests"]),
}


@pytest.fixture
def interrupted(large, messy_folder, messy_tables, tmp_path):
    """Run a job on half of the input, restart it with the rest, and return both results."""
    desk = Desk.from_folder(large, messy_folder)
    setup = StreamSetup(str(tmp_path / "job"), state_partitions=2)

    def run_split(job, tables, split):
        for table in tables:
            write_rows(
                tmp_path / table / f"{split}.parquet",
                table,
                messy_tables[table][split::2],
            )
        streams = [
            read_landing_stream(large, table, str(tmp_path / table), 1)
            for table in tables
        ]
        return job(desk, *streams, setup).result()

    def run_with_restart(job, tables):
        partial_rows = collect_sorted(run_split(job, tables, 0))
        # Simulate a failure after the batch is written but before the checkpoint commit.
        for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        return partial_rows, run_split(job, tables, 1)

    return run_with_restart


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(interrupted, messy_folder, name):
    partial_rows, result_df = interrupted(*JOBS[name])
    assert partial_rows and partial_rows != collect_sorted(result_df)
    assert_matches_sql(result_df, build_statement(name), messy_folder)


@pytest.mark.parametrize("name", [*JOBS, "stream_assign_cases"])
def test_interrupted_backfill_resumes_from_checkpoint(
    spark, messy_folder, tmp_path, monkeypatch, name
):
    def stop_after_first_batch(job):
        while (
            job.query.isActive
            and not (tmp_path / "checkpoint" / "commits" / "0").exists()
        ):
            time.sleep(0.005)
        job.query.stop()

    backfill = getattr(queries, name)
    with monkeypatch.context() as patch:
        patch.setattr(running.StreamJob, "result", stop_after_first_batch)
        backfill(spark, messy_folder, job_folder=str(tmp_path))
    assert not (tmp_path / "checkpoint" / "commits" / "2").exists()
    resumed_df = backfill(spark, messy_folder, job_folder=str(tmp_path))
    assert collect_sorted(resumed_df) == collect_sorted(backfill(spark, messy_folder))


def test_assignment_uses_refreshed_tables_without_scanning_old_batches(
    spark, make_desk, tmp_path
):
    def run_assignment(case_id):
        roster_entry = {"route_group": "A", "analyst": "ANA", "status": "Ativo"}
        desk = make_desk(
            processes=[{"process_id": "1", "process_name": "A", "own_route": True}],
            activity_types=[
                {"type_id": 1, "process_id": "1", "work_group": DEPARTMENT}
            ],
            roster=[{"loaded_on": NOW.date(), **roster_entry}],
            wf_activities=[step(known_id) for known_id in range(case_id + 1)],
        )
        write_rows(
            tmp_path / "cases" / f"{case_id}.parquet",
            "wf_cases",
            [make_case(0), make_case(case_id)],
        )
        case_stream = read_landing_stream(spark, "wf_cases", str(tmp_path / "cases"), 1)
        with recorded_scans(spark) as scans:
            setup = StreamSetup(str(tmp_path / "job"), state_partitions=1)
            result_df = deal_arriving_cases(desk, case_stream, setup).result()
        return collect_sorted(result_df), [
            scan for scan in scans if "/job/table/" in scan
        ]

    assignments, sink_scans = [run_assignment(case_id) for case_id in range(3)][-1]
    assert assignments == [(case_id, "A", case_id + 1, "ANA") for case_id in range(3)]
    assert (
        len(sink_scans) == 1
        and "batch-2" in sink_scans[0]
        and "batch-1" not in sink_scans[0]
    )


def test_new_hot_key_bypasses_stream_join_after_restart(large, empty_folder, tmp_path):
    def run_late_alerts(offset, count):
        steps = [
            step(1, finished_at=NOW + timedelta(seconds=offset + n))
            for n in range(count)
        ]
        write_rows(
            tmp_path / "wf_activities" / f"{offset}.parquet", "wf_activities", steps * 2
        )
        streams = [
            read_landing_stream(large, table, str(tmp_path / table), 1)
            for table in JOBS[name][1]
        ]
        job = raise_late_alerts(
            desk, *streams, StreamSetup(str(tmp_path / "job"), None, 1)
        )
        late_seconds = sorted(row.late_seconds for row in job.result().collect())
        (join_op,) = [
            op
            for op in job.query.lastProgress.stateOperators
            if "Join" in op.operatorName
        ]
        return late_seconds, join_op.numRowsUpdated

    name = "stream_late_alerts"
    desk = Desk.from_folder(large, empty_folder)
    write_rows(
        tmp_path / "wf_cases" / "0.parquet", "wf_cases", [make_case(1, due_at=NOW)]
    )
    assert run_late_alerts(1, 30) == (list(range(1, 31)), 31)
    assert run_late_alerts(21, 30) == (list(range(1, 51)), 0)


def test_late_call_merges_two_bursts_without_scanning_sink(spark, tmp_path):
    start = datetime(2026, 5, 1)
    landing_dir = tmp_path / "calls"
    setup = StreamSetup(str(tmp_path / "job"), state_partitions=1)

    def run_call_bursts(*hours):
        calls = [
            {
                "request_id": hour,
                "customer_code": "07",
                "opened_at": start + timedelta(hours=hour),
            }
            for hour in hours
        ]
        write_rows(landing_dir / f"{hours[0]}.parquet", "crm_requests", calls)
        with recorded_scans(spark) as scans:
            request_stream = read_landing_stream(
                spark, "crm_requests", str(landing_dir), 1
            )
            result_df = track_call_bursts(request_stream, setup).result()
        assert scans and not any("/job/table/" in scan for scan in scans)
        return collect_sorted(result_df)

    assert len(run_call_bursts(0, 144)) == 2
    assert run_call_bursts(72) == [("7", start, start + timedelta(hours=144), 3)]


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, messy_folder, messy_tables, tmp_path
):
    original_conf = spark.conf.getAll
    case_stream = replayed(spark, messy_folder, "wf_cases", str(tmp_path))
    setup = StreamSetup(str(tmp_path), state_partitions=1)
    job = keep_deadline_card(Desk.from_folder(spark, messy_folder), case_stream, setup)
    job.result()
    batch_sizes = [progress["numInputRows"] for progress in job.query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(messy_tables["wf_cases"])
    assert spark.conf.getAll == original_conf


def test_streams_multi_file_table_in_place(spark, messy_folder, messy_tables, tmp_path):
    def write_part_file(part):
        path = tmp_path / "wf_activities.parquet" / f"{part}.parquet"
        write_rows(path.with_name("_landing"), "wf_activities", steps[part::4])
        path.with_name("_landing").rename(path)

    steps = messy_tables["wf_activities"]
    for part in range(3):
        write_part_file(part)
    stream = read_landing_stream(
        spark, "wf_activities", str(tmp_path / "wf_activities.parquet"), 1
    )
    setup = StreamSetup(
        str(tmp_path / "job"), interval="100 milliseconds", state_partitions=1
    )
    job = track_case_state(Desk.from_folder(spark, messy_folder), stream, setup)
    try:
        job.query.processAllAvailable()
        write_part_file(3)
        # The first call may return based on a file listing that began before the new file arrived.
        for _ in range(2):
            job.query.processAllAvailable()
        assert_matches_sql(
            job.read(), build_statement("stream_case_state"), messy_folder
        )
    finally:
        job.query.stop()


def test_upsert_table_compaction_keeps_latest_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "BATCHES_BEFORE_FOLDING", 2)
    schema = "name string, value int"
    table = UpsertTable(spark, str(tmp_path), ["name"], schema)
    batches = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 1)],
        [("c", 2), ("c", 3)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, schema), batch_id)
    assert len(table.stored.folders()) == 2
    assert collect_sorted(table.read()) == [("a", 3), ("b", 1), ("c", 2), ("c", 3)]


def test_backfill_state_metrics_grow_at_most_linearly_with_input(
    large, empty_folder, monkeypatch
):
    def get_state_partitions(megabytes):
        monkeypatch.setattr(queries, "stored_bytes", lambda _: megabytes * 2**20)
        queries.stream_late_alerts(large, empty_folder)
        return mock_job.call_args.args[-1].state_partitions

    mock_job = Mock()
    monkeypatch.setattr(queries, "raise_late_alerts", mock_job)
    monkeypatch.setattr(queries, "replayed", Mock())
    large.conf.set("spark.sql.shuffle.partitions", "2000")
    partitions_100mb = get_state_partitions(100)
    partitions_1000mb = get_state_partitions(1000)
    # Each partition's task reports a metric for every partition, so the metric count is quadratic.
    assert partitions_100mb**2 < partitions_1000mb**2 <= 10 * partitions_100mb**2
    assert get_state_partitions(20) == large.sparkContext.defaultParallelism
    assert get_state_partitions(1) == 1
