"""Quality rules with adaptive thresholds per language and source, using only Spark built-ins.

Typical values vary by group: German words are long, and forums have more symbols than newspapers.
Each signal is therefore summarised by a mergeable quantile sketch per language and source, and a
document fails if it lies far outside its group's interquartile range (IQR). Unlike trimming fixed
percentiles, this removes nothing from a group with no outliers.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    percentile_approx,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from casedesk.llm.words import WORD, split_words
from casedesk.operators.lookups import join_skewed
from casedesk.sources.scratch import materialize

SYMBOL = "[#*$%&|<>]"

# Lower and upper quartiles, which bound a group's IQR.
IQR_QUANTILES = [0.25, 0.75]


class Signal(NamedTuple):
    """A quality metric defined as a ratio of two counts, with a minimum IQR for its thresholds."""

    count: str
    per: str
    least_width: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, can_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.025),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.2),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.1),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and counts over each full text (all 0 for null text).

    `word_chars` counts the code points in words. `n_lines` counts the lines containing a word, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered
    by any word trigram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = docs.select(
        *("doc_id", "lang", "source"),
        split_words(text).alias("words"),
        lines.alias("lines"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_words(col("words")),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", "lang", "source", *count_cols)


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_factor: float = 3.0,
    min_group: int = 100,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the `text_counts` of every row, with `base_failed`, `outliers` and `kept`.

    The base rule rejects texts that are too short or repetitive to be representative of their
    group. The rest feed the quantile sketches, whose rank error is 1 / `accuracy`. `outliers` lists
    the signals more than `iqr_factor` IQRs beyond the quartiles; a value exactly at a threshold
    passes. A group with fewer than `min_group` documents falls back to language-level thresholds.

    Null is treated as a regular language or source. Duplicate rows are all counted and returned,
    and other columns are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    counts = materialize(
        text_counts(docs).withColumn("base_failed", base_failed), "text-counts"
    )
    bounds = _thresholds(
        counts.filter(~col("base_failed")), iqr_factor, min_group, accuracy
    )
    bounds = materialize(bounds, "quality-thresholds")

    keyed = counts.withColumn("group", struct("lang", "source"))
    joined = join_skewed(
        keyed, bounds, "group", "left", source=bounds, spread_by=["doc_id"]
    )
    outliers = [
        when(~_ratio(signal).between(col(name).low, col(name).high), name)
        for name, signal in SIGNALS.items()
    ]
    flagged = joined.select(
        *counts.columns, array_compact(array(*outliers)).alias("outliers")
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _thresholds(
    counts: DataFrame, iqr_factor: float, min_group: int, accuracy: int
) -> DataFrame:
    """Compute the `low` and `high` thresholds of every signal for each `group`."""
    # Each task builds partial sketches, so only the sketches are shuffled and merged.
    sketches = [
        percentile_approx(_ratio(s), IQR_QUANTILES, accuracy).alias(n)
        for n, s in SIGNALS.items()
    ]
    # Wrap the language in a struct to get a null-safe join key.
    language_key = struct("lang").alias("language")
    language_stats = counts.groupBy(language_key).agg(struct(*sketches).alias("wider"))
    group_stats = counts.groupBy(
        language_key, struct("lang", "source").alias("group")
    ).agg(when(F.count("*") >= min_group, struct(*sketches)).alias("own"))

    def compute_bounds(name: str, signal: Signal) -> Column:
        quartiles = coalesce("own", "wider")[name]
        margin = iqr_factor * greatest(
            quartiles[1] - quartiles[0], lit(signal.least_width)
        )
        low = quartiles[0] - margin if signal.can_be_too_low else lit(0.0)
        return struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
            name
        )

    bounds = [compute_bounds(name, signal) for name, signal in SIGNALS.items()]
    return group_stats.join(language_stats, "language").select("group", *bounds)


def _ratio(signal: Signal) -> Column:
    return try_divide(signal.count, signal.per)


def _repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting to find the duplicates."""
    n_trigrams = size(words) - 2
    shifted = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("place"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeat(index: Column) -> Column:
            current = sorted_trigrams[index]
            previous = sorted_trigrams[index - 1]
            same_suffix = (current.word3 == previous.word3) & (
                current.word2 == previous.word2
            )
            return same_suffix & (current.word1 == previous.word1)

        def get_positions(index: Column) -> Column:
            starts = (sorted_trigrams[index].place, sorted_trigrams[index - 1].place)
            return array(*(start + offset for start in starts for offset in range(3)))

        repeats = F.filter(sequence(lit(1), size(sorted_trigrams) - 1), is_repeat)
        return size(array_distinct(flatten(transform(repeats, get_positions))))

    # Pass the sorted array as a lambda argument so it is evaluated once rather than per reference.
    return when(
        n_trigrams > 1, transform(array(trigrams), count_covered_words)[0]
    ).otherwise(0)
