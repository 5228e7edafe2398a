"""Boundary-value tests for column functions. The malformed strings are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import length

from casedesk.functions import deadlines, names, text, times
from tests.building import NOW, UNSET

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 5, 750_000)


@pytest.fixture
def check(spark):
    def check_values(function, expected: dict, data_type: str = "string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", function("value")).collect()) == expected

    return check_values


def test_name_normalization_strips_only_portuguese_accents(check):
    expected = {
        " joão sá ": "JOAO SA",
        "peña müller": "PEÑA MÜLLER",
        "\tç": "\tC",
        None: None,
    }
    check(names.fold, expected)


def test_customer_keys_ignore_leading_zeros(check):
    check(
        names.customer_key,
        {"0042": "42", "000": "0", "": "0", "100": "100", None: None},
    )
    check(names.known_customer_key, {"0042": "42", "000": None, "": None})


def test_account_key_normalizes_card_numbers_to_nine_digits(check):
    check(
        names.account_key,
        {"42": "000000042", "0012345678901": "123456789", "": "000000000"},
    )


def test_plain_words_keeps_text_between_tags(check):
    expected = {
        "<p>keep</p> tail": "keep tail",
        "a<b\nc>d &nbsp;": "a d nbsp",
        "1 < 2 < 3 $1": "1 2 3 1",
        "\tação! 😟": " ação",
        "!!!": "",
        None: "",
    }
    check(text.plain_words, expected)


def test_plain_words_handles_long_text_with_unclosed_tags(check):
    check(text.plain_words, {"<" * 500_000 + "fim": "fim"})


def test_note_tokens_are_removed_sequentially(check):
    expected = {
        "<<BR>P>": " ",
        "<P>OK</P>": "OK ",
        "<p>": "<p",
        "": "",
        "NAO INFORMADO": None,
    }
    check(text.plain_note, expected)


def test_title_label_restores_only_whole_word_acronyms(check):
    expected = {
        " NIP/RETORNO": "NIP/retorno",
        "PÓS-NIP": "Pós-nip",
        "guia  nipônica": "Guia  Nipônica",
        "status da gih": "Status Da GIH",
        "nip_2": "Nip_2",
    }
    check(text.title_label, expected)


def test_parse_amount_uses_decimal_comma(check):
    valid = {"1.234,56": 1234.56, "-0,5": -0.5, "12.50": 1250.0, "": 0.0}
    check(
        text.parse_amount,
        valid | dict.fromkeys(["1e3", "NaN", "1,2,3", ",5", "5\n", "٣", None]),
    )


def test_fingerprint_hashes_only_long_strings(check):
    lengths = {"x" * 63: 63, "x" * 9999: 64, None: None}
    check(lambda value: length(text.fingerprint(value)), lengths)


def test_any_time_on_1900_01_01_is_unset(check):
    expected = {
        UNSET: True,
        UNSET.replace(hour=23): True,
        UNSET.replace(day=2): False,
        None: None,
    }
    check(times.is_unset, expected, "timestamp_ntz")


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.stamp_text, "08/03/2026 02:30"),
        (times.hour_of, datetime(2026, 3, 8, 2)),
        (lambda ts: times.clock_text(ts, with_seconds=True), "02:30:05"),
        (lambda ts: times.seconds_between(times.moment(date(2026, 3, 8)), ts), 9005),
        (
            lambda ts: times.day_of(times.to_local(ts, "America/Sao_Paulo")),
            date(2026, 3, 7),
        ),
    ],
)
def test_time_functions_ignore_session_time_zone(check, function, expected):
    check(function, {DST_GAP_TIMESTAMP: expected, None: None}, "timestamp_ntz")


def test_epoch_seconds_round_down_before_1970(check):
    check(
        times.epoch_seconds,
        {datetime(1969, 12, 31, 23, 59, 59, 500_000): -1},
        "timestamp_ntz",
    )


def test_deadline_equal_to_now_is_not_overdue(check):
    expected = {
        NOW - timedelta(microseconds=1): deadlines.OVERDUE,
        NOW: deadlines.DUE_TODAY,
        datetime(2026, 6, 11): deadlines.DUE_TOMORROW,
        datetime(2026, 6, 12): deadlines.ON_TIME,
        None: None,
    }
    check(
        lambda due_at: deadlines.deadline_bucket(due_at, NOW), expected, "timestamp_ntz"
    )


def test_customer_deadline_rolls_forward_from_weekend(check):
    deadline_days = {1: 5, 2: 7, 3: 9, 4: 8}
    expected = {
        datetime(2026, 6, start): date(2026, 6, due)
        for start, due in deadline_days.items()
    }
    check(deadlines.customer_limit, expected | {None: None}, "timestamp_ntz")
