"""Forecast new cases per process and day for staff planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from casedesk.functions.times import day_of, is_set, moment
from casedesk.operators.lookups import broadcast_if_small
from casedesk.plans.cases import deduplicate_cases
from casedesk.sources.desk import Desk

HORIZON_DAYS = 14

# Daily weights decay exponentially with this half-life, since archiving lowers older weeks' counts.
HALF_LIFE_DAYS = 10.0

SUNDAY = 6


def forecast_intake(
    desk: Desk, start_date: date | None = None, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return the `forecast` and `actual` case counts for the two weeks from `start_date`.

    Defaults to the two weeks before today, which serves as a backtest. The forecast is the desk's
    exponentially weighted mean intake for that day type, multiplied by the process's share of
    cases. Both are estimated from all earlier dates. The day type is the day of the week, with
    holidays treated as Sundays.
    """
    start_date = start_date or desk.settings.today - timedelta(days=HORIZON_DAYS)
    end_date = start_date + timedelta(days=HORIZON_DAYS)
    opened = desk.cases.filter(
        is_set("opened_at") & (col("opened_at") < moment(end_date))
    )
    keys = ["process_id", "on_date"]
    is_history = col("on_date") < start_date
    counts = (
        deduplicate_cases(opened, "process_id", day_of("opened_at").alias("on_date"))
        .groupBy(*keys)
        .count()
    )

    history = counts.filter(is_history)
    share = F.sum("count") / history.agg(F.sum("count")).scalar()
    shares = history.groupBy("process_id").agg(share.alias("share"))

    # The window runs over one row per date, so its size does not grow with the number of cases.
    weight = when(
        is_history, F.pow(0.5, datediff(lit(start_date), "on_date") / half_life)
    )
    window = Window.partitionBy("kind")
    mean = try_divide(
        F.sum(weight * col("cases")).over(window), F.sum(weight).over(window)
    )
    daily_means = _daily_totals(desk, counts, start_date, end_date).select(
        "on_date", mean.alias("mean")
    )

    dates = explode(sequence(lit(start_date), date_sub(lit(end_date), 1)))
    return (
        desk.processes.select("process_id", dates.alias("on_date"))
        .join(counts, keys, "left")
        .join(shares, "process_id", "left")
        .join(daily_means, "on_date")
        .select(
            *keys,
            zeroifnull("count").alias("actual"),
            zeroifnull(col("share") * col("mean")).alias("forecast"),
        )
    )


def _daily_totals(
    desk: Desk, counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the zero-filled `cases` count and day type (`kind`) of each date since the first."""
    dates = sequence(
        least(F.min("on_date"), lit(start_date)), date_sub(lit(end_date), 1)
    )
    calendar = counts.agg(dates.alias("dates")).select(
        explode("dates").alias("on_date")
    )
    totals = counts.groupBy("on_date").agg(F.sum("count").alias("cases"))
    holidays = desk.holidays.select(
        col("holiday").alias("on_date"), lit(SUNDAY).alias("kind")
    )
    return (
        calendar.join(totals, "on_date", "left")
        .join(broadcast_if_small(holidays.distinct(), desk.holidays), "on_date", "left")
        .select(
            "on_date",
            zeroifnull("cases").alias("cases"),
            coalesce("kind", weekday("on_date")).alias("kind"),
        )
    )
