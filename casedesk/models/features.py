"""Shared model helpers: the training cutoff, and feature hashing for words and categories."""

import re
import unicodedata
from datetime import timedelta

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from casedesk.functions import ColumnOrName, as_column
from casedesk.functions.names import ACCENTED
from casedesk.functions.text import strip_tags
from casedesk.functions.times import moment
from casedesk.settings import Settings

HELD_OUT_DAYS = 30
NUM_FEATURES = 2**15

# A word is any run of letters, combining accents and digits; "1.250,00" is a single word.
WORD = r"[\p{L}\p{M}\p{N}]+(?:(?<=\d)[.,][\d.,]*\d)?"


def training_cutoff(settings: Settings) -> Column:
    """Return the midnight timestamp at which the training period ends (exclusive)."""
    return moment(settings.today - timedelta(days=HELD_OUT_DAYS))


def tokenize(text: ColumnOrName, *punctuation: str) -> Column:
    """Strip markup and split the full text into lowercase words and any `punctuation` tokens.

    Portuguese accents written as combining marks are normalized to precomposed characters.
    """
    cleaned = lower(regexp_replace(strip_tags(text), r"&\w+;", " "))
    for letter in ACCENTED.lower():
        cleaned = replace(
            cleaned, lit(unicodedata.normalize("NFD", letter)), lit(letter)
        )
    return regexp_extract_all(
        cleaned, lit("|".join([WORD, *map(re.escape, punctuation)])), 0
    )


def category_tokens(**values: ColumnOrName) -> Column:
    """Build one token per named value, such as 'process=7717'. Null is a separate category."""
    tokens = (
        concat_ws("=", lit(name), as_column(value).cast("string"))
        for name, value in values.items()
    )
    return array(*tokens)


def with_features(df: DataFrame, tokens: Column) -> DataFrame:
    """Add a `features` vector. Feature hashing needs no vocabulary and handles unseen tokens."""
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hasher.transform(df.withColumn("tokens", tokens)).drop("tokens")
