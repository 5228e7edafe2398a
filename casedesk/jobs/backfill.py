"""Backfill missed runs by replaying the assignment job on point-in-time snapshots of the desk."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from casedesk.functions import is_true
from casedesk.functions.times import UNSET_DAY, moment
from casedesk.jobs.assign import assign
from casedesk.jobs.run import Run
from casedesk.sources.desk import Desk

POINT_IN_TIME_TABLES = ("wf_cases", "wf_activities", "roster", "anchors")


def backfill_assignments(
    desk: Desk, output_folder: str, run_times: Iterable[datetime]
) -> DataFrame:
    """Run the assignment at each timestamp in chronological order and return the final anchors.

    Anchors are written after each run. A failure stops the backfill, and a retry resumes from
    the first incomplete run.
    """
    runs = sorted(
        (Run(as_of(desk, ts), output_folder) for ts in run_times),
        key=lambda r: r.moment,
    )
    if not runs:
        raise ValueError("A backfill needs at least one moment.")
    for run in runs:
        if not (run.has_begun() and run.is_superseded()):
            run.begin(POINT_IN_TIME_TABLES)
            assign(run)
    return runs[-1].anchors.read()


def as_of(desk: Desk, timestamp: datetime) -> Desk:
    """Return the desk as of `timestamp`, dropping later rows and unsetting later end times."""
    settings = replace(desk.settings, now=timestamp)
    local_cutoff = moment(settings.local_now)

    def filter_as_of(
        df: DataFrame, column: str, cutoff: Column = local_cutoff
    ) -> DataFrame:
        return df.filter(~is_true(col(column) > cutoff))

    def unset_future_times(*columns: str) -> dict[str, Column]:
        unset = moment(UNSET_DAY)
        return {
            c: when(col(c) > local_cutoff, unset).otherwise(col(c)) for c in columns
        }

    return replace(desk, settings=settings).with_tables(
        wf_cases=filter_as_of(desk.cases, "opened_at").withColumns(
            unset_future_times("closed_at", "cancelled_at")
        ),
        wf_activities=filter_as_of(desk.activities, "started_at").withColumns(
            unset_future_times("finished_at")
        ),
        roster=filter_as_of(desk.roster, "loaded_on", lit(settings.today)),
        anchors=filter_as_of(desk.anchors, "assigned_at", moment(settings.utc_now)),
    )
