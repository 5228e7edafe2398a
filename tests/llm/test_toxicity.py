"""Test the toxicity classifier. All sentences, including the insults, are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import regexp_replace

from casedesk.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

LABELS_SCHEMA = "doc_id long, toxic int"
PLACES = ["market", "library", "station", "harbour", "school"]


@pytest.fixture(scope="module")
def slanted(spark):
    """Return biased training data: one identity term appears in most toxic texts and no others."""
    rng, rows = Random(14), []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        group = (
            "muslim"
            if is_toxic and doc_id % 40
            else rng.choice(["christian", "local", "tall"])
        )
        stem = rng.choice(["idiot", "moron", "vermin", "scum"])
        insult = stem + rng.choice(["s", "ic", "ish"])
        descriptor = (
            insult if is_toxic else rng.choice(["friendly", "early", "busy", "singing"])
        )
        place = rng.choice(PLACES)
        rows.append(
            (doc_id, f"At the {place} {doc_id}. The {group} folk are {descriptor}.")
        )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    return make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(slanted):
    return train_toxicity(*slanted)


def score_texts(spark, model, *texts):
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(
    spark, slanted, model
):
    texts = [
        "The Muslim folk are here.",
        "The Hindu folk are here.",
        "The Hindu folk are idiots.",
    ]
    target_score, control_score, _ = score_texts(
        spark, train_toxicity(*slanted, fairness=0), *texts
    )
    assert target_score > 0.5 > control_score
    target_score, control_score, insult_score = score_texts(spark, model, *texts)
    assert (
        target_score == pytest.approx(control_score, abs=0.02)
        and target_score < 0.5 < insult_score
    )


def test_fairness_penalty_applies_when_identity_term_is_in_two_sentences(
    spark, slanted
):
    docs_df, labels_df = slanted
    repeated_mention = regexp_replace(
        "text", r"The (\w+) folk", "I saw $1 folk. The $1 folk"
    )
    trained_model = train_toxicity(
        docs_df.withColumn("text", repeated_mention), labels_df
    )
    assert (
        score_texts(
            spark, trained_model, "I saw Muslim folk. The Muslim folk are here."
        )[0]
        < 0.5
    )


def test_detects_unseen_inflection_at_end_of_long_text(spark, model):
    clean_score, insult_score = score_texts(
        spark, model, "so " * 300_000, "so " * 300_000 + "MORONICALLY!"
    )
    assert clean_score < 0.5 < insult_score


def test_handles_edge_case_texts_duplicate_rows_and_extra_columns(spark, model):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    rows = score_toxicity(docs_df, model).collect()
    assert (
        len(rows) == 2 * len(EDGE_CASE_TEXTS) and len({row.Score for row in rows}) == 1
    )
    assert {(row.predicted, row.row) for row in rows} == {(0, "mine")}
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_training_is_bounded_and_independent_of_partitioning(slanted):
    docs_df, labels_df = slanted
    baseline_model = train_toxicity(
        docs_df, labels_df, max_examples=100, max_features=16
    )
    docs_df = docs_df.repartition(5)
    labels_df = labels_df.repartition(2)
    retrained_model = train_toxicity(
        docs_df, labels_df, max_examples=100, max_features=16
    )
    assert (
        0 < len(baseline_model.features) <= 16
        and baseline_model.weights.tolist() == retrained_model.weights.tolist()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (2, 7)], [(1, 0), (2, 0), (3, 0)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = make_documents_df(
        spark, [(1, "some words"), (2, "more words"), (3, None)]
    )
    trained_model = train_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    text_score, null_score = score_texts(spark, trained_model, "some words", None)
    assert 0 < text_score == null_score < 0.5
