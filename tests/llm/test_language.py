"""Tests for language identification: profile encoding and edge-case inputs."""

from collections import Counter

import numpy as np
import pytest

from casedesk.llm.language import (
    HypervectorEncoder,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import make_documents_df, with_clashing_columns

# Synthetic test sentences.
ENGLISH = "the weather is nice and the children are playing in the garden with their neighbours"
GERMAN = (
    "das Wetter ist schön und die Kinder spielen mit ihren Nachbarn im großen Garten"
)
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (GERMAN, "de")]
    rows += [(ENGLISH, None), (None, "fr"), ("1", "es")]
    return train_language_model(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )


def test_profile_sums_products_of_rotated_letter_vectors():
    def get_bipolar_vector(letter):
        bits = np.unpackbits(
            encoder.letter_vectors(np.array([ord(letter)])).view(np.uint8)
        )
        return np.where(bits, -1, 1)

    encoder = HypervectorEncoder(256, seed=3)
    cjk_chars = "".join(map(chr, range(0x4E00, 0x5200)))
    normalized = f"\0abab\0ab\0é\0{cjk_chars}\0"
    trigram_counts = Counter(zip(normalized, normalized[1:], normalized[2:]))
    expected = sum(
        count.bit_length()
        * np.roll(get_bipolar_vector(a), 128)
        * np.roll(get_bipolar_vector(b), 64)
        * get_bipolar_vector(c)
        for (a, b, c), count in trigram_counts.items()
    )
    text = f"ABab, ab 1 e\u0301 {cjk_chars}"
    assert encoder.profile(text).tolist() == expected.tolist()
    assert encoder.profile(text, "", text).tolist() == (2 * expected).tolist()


def test_classifies_unseen_edge_case_and_very_long_texts(spark, model):
    texts = ["THEIR children play", "die schönen Nachbarn", "- " * 600_000 + GERMAN]
    texts += [None, "", "12 ?!"]
    predictions_df = identify_language(
        with_clashing_columns(make_documents_df(spark, enumerate(texts))), model
    )
    rows = predictions_df.orderBy("doc_id").collect()
    assert model.languages == ("de", "en") and rows[0].guess == "mine"
    assert [row.lang_pred for row in rows] == ["en", "de", "de", "und", "und", "und"]
    assert [row.Score for row in rows[2:]] == pytest.approx([1, 0, 0, 0])


def test_filters_out_unknown_script(spark, model):
    docs = make_documents_df(
        spark, [(1, ENGLISH), (1, ENGLISH), (2, "дети играют в саду"), (None, None)]
    )
    assert filter_by_language_score(docs, model, 0.1).collect() == [(1, ENGLISH)] * 2


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        spark.createDataFrame([(ENGLISH, "b"), (ENGLISH, "a")], SCHEMA)
    )
    assert (
        identify_language(make_documents_df(spark, [(1, "the garden")]), tied_model)
        .first()
        .lang_pred
        == "a"
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(spark.createDataFrame([], SCHEMA))
    assert identify_language(
        make_documents_df(spark, [(1, ENGLISH)]), empty_model
    ).first()[2:] == ("und", 0)
    assert identify_language(make_documents_df(spark, []), model).collect() == []
