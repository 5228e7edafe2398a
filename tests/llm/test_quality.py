"""Tests for quality rules: text counts against a Python reference, and per-group thresholds."""

from collections import Counter
from random import Random

from casedesk.llm.quality import evaluate_quality, text_counts
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_counts_match_reference_without_python_udfs(spark, capsys):
    rng = Random(12)
    fragments = ["a", "b", "A", "😀#", "<|>", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        random_text(rng, 50_000, 60),
    ]
    counts_df = text_counts(
        spark.createDataFrame([(1, text, "en", "s") for text in texts], SCHEMA)
    )
    assert_same_rows([row[3:] for row in counts_df.collect()], map(counted, texts))
    counts_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_outlier_thresholds_depend_on_language_and_source(large):
    def make_text(n_symbols=0, word_padding=""):
        return (
            random_text(rng, 100)
            .replace("w", f"w{word_padding}")
            .replace("w", "#", n_symbols)
        )

    rng = Random(13)
    rows = [(0, make_text(), "en", "news") for _ in range(90)]
    rows += [(0, make_text(n_symbols=30), "en", None) for _ in range(20)]
    rows += [(0, make_text(word_padding="keiten"), None, "news") for _ in range(20)]
    rows += [
        (1, make_text(n_symbols=30), "en", "news"),
        (2, make_text(word_padding="keiten"), "en", "news"),
    ]
    rows += [(3, make_text(), None, "news")]
    rows += [(4, make_text(n_symbols=30), "en", "tiny"), (5, make_text(), "en", "tiny")]
    result_rows = evaluate_quality(
        large.createDataFrame(rows, SCHEMA), min_group=20
    ).collect()
    assert len(result_rows) == len(rows)
    assert {row.doc_id: row.outliers for row in result_rows if not row.kept} == {
        1: ["symbols"],
        2: ["word_length"],
        3: ["word_length"],
        4: ["symbols"],
    }


def test_base_rule_boundaries_with_edge_case_rows_and_extra_columns(spark):
    def make_distinct_words(n_words):
        return " ".join(f"w{i:02d}" for i in range(n_words))

    texts = {
        1: make_distinct_words(49),
        2: make_distinct_words(50),
        3: "rep " * 50 + make_distinct_words(50),
        None: None,
    }
    texts[4] = "rep " * 51 + make_distinct_words(50)
    rows = [(doc_id, text, str(doc_id), None) for doc_id, text in texts.items()]
    result_df = evaluate_quality(
        with_clashing_columns(spark.createDataFrame(rows * 2, SCHEMA))
    )
    expected = [(doc_id, doc_id not in (2, 3), doc_id in (2, 3)) for doc_id in texts]
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "kept").collect(), expected * 2
    )
    assert evaluate_quality(spark.createDataFrame([], SCHEMA)).collect() == []
