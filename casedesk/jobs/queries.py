"""Trial runs of the jobs against a folder of input tables.

Each job runs in full, writes to a new folder under `spark.checkpoint.dir`, and returns its output.
"""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casedesk.jobs import (
    assign,
    audit,
    backfill,
    catalog,
    oversight,
)
from casedesk.jobs.run import Run
from casedesk.plans.handover import with_handover
from casedesk.plans.routing import department_queue
from casedesk.plans.worklist import reviewed_worklist
from casedesk.settings import DEFAULTS, Settings
from casedesk.sources.desk import Desk
from casedesk.sources.scratch import materialize, scratch_folder

BACKFILL_DAYS = 3


def backfill_assignments(
    spark: SparkSession, input_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill `BACKFILL_DAYS` daily runs ending at `settings.now` and return the final anchors."""
    run_times = [
        settings.now - timedelta(days=days_ago) for days_ago in range(BACKFILL_DAYS)
    ]
    desk = Desk.from_folder(spark, input_folder, settings)
    return backfill.backfill_assignments(
        desk, scratch_folder(spark, "trial"), run_times
    )
