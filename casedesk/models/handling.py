"""Predict a step's handling time in hours, using features known when it starts."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, datediff, expm1, greatest, lit, log1p

from casedesk.functions.times import day_of, if_set, is_set
from casedesk.models.features import category_tokens, training_cutoff, with_features
from casedesk.plans.steps import (
    handling_hours,
    has_duration,
    is_work,
    deduplicate_steps,
)
from casedesk.sources.desk import Desk
from casedesk.sources.scratch import materialize

FEATURE_COLUMNS = ("type_id", "agent_id", "description", "days_allowed")
PASSTHROUGH_COLUMNS = ("case_id", "type_id", "agent_id", "started_at", "actual_hours")


def predict_handling_time(desk: Desk) -> DataFrame:
    """Return `predicted_hours` for each recent work step, using ridge regression on ln(1 + hours).

    Steps with identical features are pre-aggregated to their mean label and weighted by count.
    This gives the same fit, and each solver iteration scans the groups instead of all steps.
    """
    cutoff = training_cutoff(desk.settings)
    steps = deduplicate_steps(
        desk.activities.filter(is_work() & is_set("started_at"))
    ).withColumns(
        {
            "actual_hours": handling_hours(),
            "days_allowed": datediff(day_of(if_set("due_at")), day_of("started_at")),
        }
    )
    training = steps.filter(has_duration() & (col("finished_at") < cutoff))
    groups = training.groupBy(*FEATURE_COLUMNS).agg(
        avg(log1p("actual_hours")).alias("label"), count("*").alias("steps")
    )
    groups = materialize(groups, "step-groups")
    recent = steps.filter(col("started_at") >= cutoff)
    if groups.isEmpty():
        return recent.select(*PASSTHROUGH_COLUMNS, lit(0.0).alias("predicted_hours"))
    tokens = category_tokens(**{name: name for name in FEATURE_COLUMNS})
    estimator = LinearRegression(weightCol="steps", regParam=0.05, maxIter=20, tol=1e-4)
    model = estimator.fit(with_features(groups, tokens))
    hours = expm1(greatest("prediction", lit(0.0))).alias("predicted_hours")
    return model.transform(with_features(recent, tokens)).select(
        *PASSTHROUGH_COLUMNS, hours
    )
