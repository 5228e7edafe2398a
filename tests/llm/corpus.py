"""Helpers for small test corpora. All texts are synthetic, and many are deliberately malformed."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that could collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    *(
        "row",
        "places",
        "cut",
        "anchor",
        "digest",
        "start",
        "count",
        "n_rows",
        "slices",
        "_slice",
    ),
    *(
        "chunk",
        "item",
        "part",
        "site",
        "guess",
        "origin",
        "key",
        "words",
        "group",
        "odd.name",
    ),
    *(
        "Score",
        "kept",
        "copies",
        "size",
        "n_removed",
        "verdict",
        "offset",
        "component_id",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "İ\u00a0ß\u2003😀 \x1c\x85",
    "保険 " * 3,
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace in plain Python."""
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of `n_words` random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new ones."""
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with at most three partitions from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CLASHING_NAMES`."""
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))
