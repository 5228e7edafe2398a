"""Test models for holdout accuracy, target leakage and handling of sparse or messy input."""

import math
import re
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from casedesk import Desk
from casedesk.functions.times import is_set, moment
from casedesk.models import breach, complement, handling, intake, queries, themes
from casedesk.models.features import tokenize
from tests.building import NOW, UNSET, make_case, step
from tests.comparing import collect_sorted, run_sql
from tests.sessions import recorded_plans

CUTOFF = datetime(2026, 5, 11)
BEFORE_CUTOFF = datetime(2026, 4, 1)


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return Desk.from_folder(spark, sample_folder)


def mask_outcomes_after_cutoff(df, start_col: str, end_col: str):
    """Reset populated end timestamps to UNSET for rows that started at or after the cutoff."""
    should_mask = (col(start_col) >= moment(CUTOFF)) & is_set(end_col)
    return df.withColumn(
        end_col, when(should_mask, moment(UNSET)).otherwise(col(end_col))
    )


def test_breach_risk_ranks_holdout_cases_without_leakage(sample):
    predictions = breach.predict_deadline_breach(sample).toPandas()
    labelled = predictions.dropna()
    breached = labelled.breached.astype(bool)
    auc = (labelled.risk.rank()[breached].mean() - (breached.sum() + 1) / 2) / (
        ~breached
    ).sum()
    assert auc >= 0.70 and abs(labelled.risk.mean() - breached.mean()) <= 0.15

    masked_desk = sample.with_tables(
        wf_cases=mask_outcomes_after_cutoff(sample.cases, "opened_at", "closed_at")
    )
    risks = dict(
        breach.predict_deadline_breach(masked_desk).select("case_id", "risk").collect()
    )
    assert risks == pytest.approx(
        dict(zip(predictions.case_id, predictions.risk)), abs=1e-6
    )


@pytest.mark.parametrize(
    "history", [[], [make_case(2, opened_at=BEFORE_CUTOFF, due_at=BEFORE_CUTOFF)]]
)
def test_breach_risk_is_a_probability_with_empty_or_single_class_history(
    make_desk, history
):
    desk = make_desk(wf_cases=[make_case(1, opened_at=CUTOFF, due_at=NOW), *history])
    ((case_id, breached, risk),) = breach.predict_deadline_breach(desk).collect()
    assert (case_id, breached) == (1, None) and 0 <= risk <= 1


def test_complement_suggestions_meet_accuracy_threshold(sample):
    labelled_df = complement.suggest_complement(sample).join(
        sample.complements, "complement_id"
    )
    is_correct = [
        row.complement_id == row.suggested_id for row in labelled_df.collect()
    ]
    assert np.mean(is_correct) >= 0.6


def test_suggestions_are_case_insensitive_and_handle_missing_text(make_desk):
    large_id = 2**60 + 1
    training_examples = [(1, 7, "vacina"), (2, 7, "dose"), (3, large_id, "óculos")]
    cases = [
        make_case(
            case_id, complement_id=label, opening_text=text, opened_at=BEFORE_CUTOFF
        )
        for case_id, label, text in training_examples
    ]
    cases += [
        make_case(4, opening_text="<b>ÓCULOS</b>"),
        make_case(5, complement_id=99, opened_at=BEFORE_CUTOFF),
    ]
    desk = make_desk(
        wf_cases=cases, complements=[{"complement_id": 7}, {"complement_id": large_id}]
    )
    assert collect_sorted(complement.suggest_complement(desk)) == [
        (4, None, large_id),
        (5, 99, 7),
    ]
    assert complement.suggest_complement(make_desk(wf_cases=cases)).isEmpty()


def test_handling_time_beats_mean_baseline_without_leakage(sample):
    predictions = handling.predict_handling_time(sample).toPandas()
    labelled = predictions.dropna(subset="actual_hours")
    log_actual = np.log1p(labelled.actual_hours)
    errors = log_actual - np.log1p(labelled.predicted_hours)
    assert math.sqrt(np.mean(errors**2)) <= 0.9 * log_actual.std()

    masked_df = mask_outcomes_after_cutoff(
        sample.activities, "started_at", "finished_at"
    )
    masked_predictions = handling.predict_handling_time(
        sample.with_tables(wf_activities=masked_df)
    ).toPandas()
    assert np.unique(masked_predictions.predicted_hours) == pytest.approx(
        np.unique(predictions.predicted_hours)
    )


@pytest.mark.parametrize(("history", "hours"), [([], 0), ([0], 0), ([3, 3], 3)])
def test_handling_time_is_finite_with_empty_or_constant_history(
    make_desk, history, hours
):
    training_steps = [
        step(
            i,
            started_at=BEFORE_CUTOFF,
            finished_at=BEFORE_CUTOFF + timedelta(hours=duration),
        )
        for i, duration in enumerate(history)
    ]
    desk = make_desk(wf_activities=[*training_steps, step(9, 5)])
    (prediction,) = handling.predict_handling_time(desk).collect()
    assert (
        prediction.actual_hours is None
        and prediction.predicted_hours == pytest.approx(hours)
    )


def test_forecast_beats_recent_mean_baseline_without_leakage(sample, sample_folder):
    recent_means_sql = """
        SELECT process_id, count(DISTINCT case_id) / 28 FROM wf_cases
        WHERE opened_at >= '2026-04-29' AND opened_at < '2026-05-27' GROUP BY process_id"""
    daily_counts_sql = """
        SELECT process_id, opened_at::DATE, count(DISTINCT case_id) FROM wf_cases GROUP BY ALL"""
    baseline = dict(run_sql(recent_means_sql, sample_folder)[1])
    daily_counts = {
        row[:2]: row[2] for row in run_sql(daily_counts_sql, sample_folder)[1]
    }
    forecasts = intake.forecast_intake(sample).collect()
    assert len(forecasts) == 14 * sample.processes.count()
    assert all(row.actual == daily_counts.get(row[:2], 0) for row in forecasts)
    baseline_error = sum(
        abs(row.actual - baseline.get(row.process_id, 0)) for row in forecasts
    )
    assert (
        sum(abs(row.actual - row.forecast) for row in forecasts) <= 0.9 * baseline_error
    )

    training_df = sample.cases.where(col("opened_at") < moment(date(2026, 5, 27)))
    training_only_forecasts = intake.forecast_intake(
        sample.with_tables(wf_cases=training_df)
    ).collect()
    assert {row[:2]: row.forecast for row in training_only_forecasts} == pytest.approx(
        {row[:2]: row.forecast for row in forecasts}
    )


def test_future_forecast_reflects_weekly_seasonality_and_holidays(make_desk):
    days = [NOW - timedelta(days=days_ago) for days_ago in range(1, 60)]
    open_times = [day for day in days for _ in range(3 if day.weekday() < 5 else 1)]
    desk = make_desk(
        wf_cases=[
            make_case(i, process_id="1", opened_at=ts)
            for i, ts in enumerate(open_times)
        ],
        processes=[{"process_id": "1"}, {"process_id": "idle"}],
        holidays=[{"holiday": date(2026, 6, 12)}] * 2,
    )
    forecasts = {
        row[:2]: row.forecast
        for row in intake.forecast_intake(desk, NOW.date()).collect()
    }
    thursday_to_monday = [forecasts["1", date(2026, 6, day)] for day in range(11, 16)]
    assert thursday_to_monday == pytest.approx([3, 1, 1, 1, 3])
    assert forecasts["idle", NOW.date()] == 0


def test_detects_growing_theme_across_complements(make_desk):
    # These complaints are synthetic.
    baseline_texts = [
        "O boleto veio errado",
        "Negaram minha cirurgia",
        "A ambulância demorou horas",
    ]
    app_crash_texts = ["O aplicativo travou", "Meu <b>APLICATIVO</b> já travou!"]
    rng, cases = Random(5), []
    for i in range(900):
        is_recent = i % 2
        sentences = [baseline_texts[i % 3]]
        if rng.random() < (0.5 if is_recent else 0.1):
            sentences.append(rng.choice(app_crash_texts))
        opened_at = NOW - timedelta(days=10 if is_recent else 40)
        text = ". ".join(sentences)
        cases.append(
            make_case(i, complement_id=i % 3, opened_at=opened_at, opening_text=text)
        )
    desk = make_desk(
        wf_cases=[*cases, *cases[:50], make_case(-1), make_case(-2, opening_text="!!!")]
    )
    result = themes.complaint_themes(desk).collect()
    (growing_theme,) = [theme for theme in result if theme.is_growing]
    assert (
        growing_theme.theme == "aplicativo travou"
        and growing_theme.main_complement_share < 0.5
    )
    assert growing_theme.cases == sum(
        "travou" in case["opening_text"] for case in cases
    )
    baseline_counts = {row.theme: row.cases for row in result if row != growing_theme}
    phrases = ["boleto veio errado", "negaram cirurgia", "ambulância demorou horas"]
    assert baseline_counts == dict.fromkeys(phrases, 300)


def test_merges_variants_of_rare_new_theme_and_separates_boilerplate(make_desk):
    # These complaints are synthetic.
    baseline_texts = [
        "O boleto veio errado",
        "Negaram minha cirurgia",
        "A ambulância demorou horas",
    ]
    new_theme_texts = [
        "A selfie falhou. Recusaram a biometria",
        "Biometria inválida",
        "A selfie falhou",
    ]
    cases = []
    for i in range(24_000):
        days_ago = (10, 40, 400)[min(i // 1500, 2)]
        sentences = [new_theme_texts[i % 3]] if i < 45 else [baseline_texts[i % 3]]
        sentences += ["Sou cliente antigo"] * (i % 4 == 0) + ["Bom dia"] * (i < 600)
        opened_at = NOW - timedelta(days=days_ago)
        text = ". ".join(sentences)
        cases.append(
            make_case(i, complement_id=i % 3, opened_at=opened_at, opening_text=text)
        )
    result = themes.complaint_themes(make_desk(wf_cases=cases)).collect()
    (growing_theme,) = [theme for theme in result if theme.is_growing]
    assert (
        growing_theme.phrases
        == "selfie falhou; biometria inválida; recusaram biometria"
    )
    assert growing_theme.cases == 45 < 0.002 * len(cases)
    assert [theme.theme for theme in result if theme.is_boilerplate] == [
        "cliente antigo"
    ]
    assert len(result) == 5


def test_message_themes_separate_unrelated_topics(sample):
    result = themes.message_themes(sample).where("NOT is_boilerplate").collect()
    (weather_phrases,) = [
        set(row.phrases.split("; ")) for row in result if "enchente" in row.phrases
    ]
    assert {
        "temporal",
        "alagamento",
        "estrada interditada",
    } < weather_phrases and "golpe" not in weather_phrases
    assert any(row.is_growing for row in result)


def test_tokenize_keeps_digits_short_words_and_combining_accents(spark):
    text = lit("<b>Um RX</b>&nbsp;em 3D: 1.250,00. Ac\u0327a\u0303o, sen\u0303or")
    expected = ["um", "rx", "em", "3d", "1.250,00", "ação", "sen\u0303or"]
    assert spark.range(1).select(tokenize(text)).first()[0] == expected


def test_forecast_training_includes_oldest_cases(make_desk):
    old_case = make_case(1, process_id="old", opened_at=datetime(2024, 1, 2))
    recent_case = make_case(2, process_id="new", opened_at=CUTOFF)
    desk = make_desk(
        wf_cases=[old_case, recent_case], processes=[{"process_id": "old"}]
    )
    assert sum(row.forecast for row in intake.forecast_intake(desk).collect()) > 0


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        (queries.predict_deadline_breach, "risk"),
        (queries.suggest_complement, "suggested_id"),
        (queries.predict_handling_time, "predicted_hours"),
        (queries.forecast_intake, "forecast"),
        (queries.complaint_themes, "cases"),
        (queries.message_themes, "messages"),
    ],
)
def test_models_handle_messy_and_empty_tables(
    spark, messy_folder, empty_folder, query, answer
):
    messy_df = query(spark, messy_folder)
    empty_df = query(spark, empty_folder)
    values = [row[answer] for row in messy_df.collect()]
    assert values and all(0 <= value < math.inf for value in values)
    assert empty_df.collect() == [] and empty_df.dtypes == messy_df.dtypes


def test_shuffle_partitions_scale_with_phrase_count(spark):
    session = spark.newSession()
    session.conf.set("spark.casedesk.rowsPerTask", "50")
    # This complaint is synthetic.
    text = lit("Boleto errado. Cirurgia negada")
    columns = {"text": text, "at": moment(NOW), "complement_id": lit(1)}
    texts_df = session.range(300).toDF("text_id").withColumns(columns)
    with recorded_plans(session) as plans:
        themes_df = themes.find_themes(texts_df, NOW.date())
    partition_counts = re.findall(
        r"hashpartitioning\(text_id#[^)]*, (\d+)\)", "".join(plans)
    )
    assert min(map(int, partition_counts)) >= 2 * 300 / 50
    theme_counts = dict(themes_df.select("theme", "texts").collect())
    assert theme_counts == {"boleto errado": 300, "cirurgia negada": 300}
