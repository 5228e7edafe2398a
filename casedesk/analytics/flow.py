"""Case flow analytics: time with the department, group handoffs and expected remaining steps.

These analyses sort the steps within each case. Most cases need a single shuffle, while the few
very large ones (hot keys) are split into blocks to handle skew. Both paths give the same result.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    when,
)

from casedesk.functions.times import DAY, epoch_seconds, hours_between, is_set, moment
from casedesk.operators.chains import compute_expected_moves
from casedesk.operators.intervals import trim_overlaps
from casedesk.operators.sequences import Ordering, apply_ordered_by_key
from casedesk.operators.skew import split_by_hot_keys
from casedesk.plans.cases import is_closed, deduplicate_cases
from casedesk.plans.deadlines import business_calendar
from casedesk.plans.steps import in_department, is_open_step, with_type
from casedesk.sources.desk import Desk

STEP_ORDER = ("started_at", "type_id")


def time_with_department(desk: Desk) -> DataFrame:
    """Return the count and duration of department stays per case, counting overlaps once."""
    steps = with_type(desk, desk.activities.filter(is_set("started_at")), "work_group")
    end_ts = when(is_open_step(), moment(desk.settings.local_now)).otherwise(
        col("finished_at")
    )
    intervals = (
        steps.filter(in_department(desk))
        .select(
            "case_id",
            epoch_seconds("started_at").alias("start"),
            epoch_seconds(end_ts).alias("end"),
        )
        .filter(col("end") > col("start"))
    )
    regular_df, hot_df = split_by_hot_keys(intervals, "case_id", desk.activities)
    return _aggregate_stays(desk, regular_df, None).union(
        _aggregate_stays(desk, hot_df, 7 * DAY)
    )


def group_handoffs(desk: Desk) -> DataFrame:
    """Aggregate handoffs between work groups, including bounces back to the sending group."""
    steps = with_type(desk, _started_steps(desk), "work_group").dropna(
        subset=["work_group"]
    )
    per_case = apply_ordered_by_key(
        steps, ["case_id"], STEP_ORDER, _count_handoffs, desk.activities
    )
    return per_case.groupBy("from_group", "to_group").agg(
        F.sum("handoffs").alias("handoffs"),
        count("*").alias("cases"),
        F.sum("bounces").alias("bounces"),
        (F.sum("hours") / F.sum("handoffs")).alias("mean_hours"),
    )


def expected_remaining_steps(desk: Desk) -> DataFrame:
    """Estimate the steps remaining after each activity type from transitions in closed cases."""
    count_closed_transitions = partial(
        _count_transitions, cases=deduplicate_cases(desk.cases.filter(is_closed()))
    )
    per_case = apply_ordered_by_key(
        _started_steps(desk),
        ["case_id"],
        STEP_ORDER,
        count_closed_transitions,
        desk.activities,
    )
    transitions = per_case.groupBy("state", "successor").agg(
        F.sum("count").alias("count")
    )
    return compute_expected_moves(transitions).toDF(
        "type_id", "visits", "remaining_steps"
    )


def _started_steps(desk: Desk) -> DataFrame:
    return desk.activities.filter(is_set("started_at")).select("case_id", *STEP_ORDER)


def _aggregate_stays(
    desk: Desk, intervals: DataFrame, block_seconds: int | None
) -> DataFrame:
    calendar = business_calendar(desk)
    segments = trim_overlaps(intervals, "case_id", block_seconds)
    elapsed = {}
    for bound in ("start", "end"):
        day = date_from_unix_date(floor(col(bound) / DAY).cast("int"))
        segments = calendar.with_position(segments, day, f"{bound}_day")
        intraday_seconds = when(
            col(f"{bound}_day.is_business"), pmod(bound, lit(DAY))
        ).otherwise(0)
        elapsed[bound] = col(f"{bound}_day.days_before") * DAY + intraday_seconds
    return segments.groupBy("case_id").agg(
        count_if("begins_stretch").alias("stays"),
        F.sum(col("end") - col("start")).alias("total_seconds"),
        F.sum(elapsed["end"] - elapsed["start"]).alias("business_seconds"),
    )


def _count_handoffs(steps: DataFrame, ordering: Ordering) -> DataFrame:
    with_previous = ordering.with_previous(steps, "work_group", "started_at")
    from_group = col("previous.work_group")
    handoffs = ordering.with_next(
        with_previous.filter(from_group != col("work_group")), "work_group"
    )
    return handoffs.groupBy(
        "case_id", from_group.alias("from_group"), col("work_group").alias("to_group")
    ).agg(
        count("*").alias("handoffs"),
        count_if(col("next.work_group") == from_group).alias("bounces"),
        F.sum(hours_between("previous.started_at", "started_at")).alias("hours"),
    )


def _count_transitions(
    visits: DataFrame, ordering: Ordering, cases: DataFrame
) -> DataFrame:
    with_next = ordering.with_next(ordering.distinct(visits), "type_id")
    transitions = with_next.groupBy(
        "case_id", col("type_id").alias("state"), col("next.type_id").alias("successor")
    )
    return transitions.count().join(cases, "case_id")
