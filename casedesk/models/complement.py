"""Predict a case's complement from its opening text so that cases without one can be routed."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from casedesk.functions import is_true
from casedesk.models.features import training_cutoff, with_features, tokenize
from casedesk.operators.lookups import broadcast_if_small
from casedesk.plans.cases import deduplicate_cases
from casedesk.sources.desk import Desk


def suggest_complement(desk: Desk) -> DataFrame:
    """Predict a `suggested_id` with naive Bayes for each case outside the training set.

    The model is trained on cases opened before the cutoff that have a known complement. If there
    are none, the result is empty.
    """
    known_ids = desk.complements.select("complement_id", lit(True).alias("labelled"))
    cases = desk.cases.join(
        broadcast_if_small(known_ids, desk.complements), "complement_id", "left"
    )
    is_training = is_true(
        col("labelled") & (col("opened_at") < training_cutoff(desk.settings))
    )
    training = _featurize_texts(cases.filter(is_training))
    to_score = _featurize_texts(cases.filter(~is_training))
    indexer = StringIndexer(inputCol="complement_id", outputCol="label")
    indexer_model = indexer.fit(cases.filter(is_training))
    if not indexer_model.labels:
        null_suggestion = lit(None).cast("bigint").alias("suggested_id")
        return to_score.select("case_id", "complement_id", null_suggestion).limit(0)
    model = NaiveBayes(smoothing=0.01).fit(indexer_model.transform(training))
    suggested = get(lit(indexer_model.labels), col("prediction").cast("int")).cast(
        "bigint"
    )
    predictions = model.transform(to_score).withColumn("suggested_id", suggested)
    return predictions.select("case_id", "complement_id", "suggested_id")


def _featurize_texts(cases: DataFrame) -> DataFrame:
    return with_features(
        deduplicate_cases(cases, "complement_id", "opening_text"),
        tokenize("opening_text"),
    )
