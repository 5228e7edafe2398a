"""Test backfills against the reference statement run on point-in-time snapshots built in Python."""

from datetime import timedelta

import pytest
from casedesk.jobs import assign, backfill
from casedesk.settings import DEFAULTS
from casedesk.statements import build_statement
from tests.building import UNSET, make_case, step
from tests.sessions import recorded_broadcasts
from tests.test_assignment import EARLIER, TABLES

AS_OF_TIMES = [DEFAULTS.now - timedelta(days=days_ago) for days_ago in (6, 2, 0)]


def rows_as_of(rows, as_of, start_col, *end_cols):
    def is_after_cutoff(timestamp):
        return timestamp is not None and timestamp > as_of

    started_rows = [row for row in rows if not is_after_cutoff(row[start_col])]
    return [
        row | {col: UNSET for col in end_cols if is_after_cutoff(row[col])}
        for row in started_rows
    ]


def test_backfill_does_not_broadcast_fact_tables(spark, make_desk, tmp_path):
    case_ids = range(300)
    fact_tables = {
        "wf_cases": [make_case(case_id) for case_id in case_ids],
        "wf_activities": [
            *(step(case_id) for case_id in case_ids),
            *(
                step(case_id, agent_id=3, finished_at=EARLIER)
                for case_id in case_ids[::3]
            ),
        ],
        "anchors": [
            TABLES["anchors"][0] | {"case_id": case_id} for case_id in case_ids[1::3]
        ],
    }
    desk = make_desk(**TABLES | fact_tables)
    with recorded_broadcasts(spark) as broadcast_row_counts:
        anchors_df = backfill.backfill_assignments(
            desk, str(tmp_path), AS_OF_TIMES[-1:]
        )
    assert max(broadcast_row_counts) <= len(TABLES["roster"])
    origin_counts = dict(anchors_df.groupBy("origin").count().collect())
    assert origin_counts == {
        "RETORNO_DIRECT": 100,
        "RR_LEASTLOAD_NORM": 100,
        "RR_SAFE": 100,
    }
