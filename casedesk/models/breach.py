"""Predict the risk that a case misses its deadline, using features known when it is opened."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, datediff, lit, weekday, when

from casedesk.functions.times import day_of, is_set, moment
from casedesk.models.features import (
    category_tokens,
    training_cutoff,
    with_features,
    tokenize,
)
from casedesk.plans.cases import is_closed, is_open, deduplicate_cases
from casedesk.sources.desk import Desk
from casedesk.sources.scratch import materialize

DEFAULT_RISK = 0.5


def predict_deadline_breach(desk: Desk) -> DataFrame:
    """Predict each recent case's `risk` by logistic regression on category, time allowed and text.

    `breached` is the actual outcome, or null if the deadline has not passed yet.
    """
    eligible = desk.cases.filter(
        (is_open() | is_closed()) & is_set("opened_at") & is_set("due_at")
    )
    cutoff = training_cutoff(desk.settings)
    training = eligible.filter((col("opened_at") < cutoff) & (col("due_at") < cutoff))
    recent = _build_examples(desk, eligible.filter(col("opened_at") >= cutoff))
    if training.isEmpty():
        return recent.select("case_id", "breached", lit(DEFAULT_RISK).alias("risk"))
    label = col("breached").cast("double").alias("label")
    estimator = LogisticRegression(
        family="binomial", regParam=0.02, maxIter=20, tol=1e-4
    )
    model = estimator.fit(
        materialize(
            _build_examples(desk, training).select("features", label), "training"
        )
    )
    risk = vector_to_array(col("probability"))[1]
    return model.transform(recent).select("case_id", "breached", risk.alias("risk"))


def _build_examples(desk: Desk, cases: DataFrame) -> DataFrame:
    """Return one row per case with its outcome and the features known when it was opened."""
    is_late = is_open() | (col("closed_at") > col("due_at"))
    breached = when(col("due_at") < moment(desk.settings.local_now), is_late).alias(
        "breached"
    )
    input_columns = [
        "process_id",
        "complement_id",
        "opening_text",
        "opened_at",
        "due_at",
    ]
    categories = category_tokens(
        process="process_id",
        complement="complement_id",
        days_allowed=datediff(day_of("due_at"), day_of("opened_at")),
        weekday=weekday(day_of("opened_at")),
    )
    return with_features(
        deduplicate_cases(cases, *input_columns, breached),
        concat(categories, tokenize("opening_text")),
    )
