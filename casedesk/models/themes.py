"""Detect recurring themes in customer text and test whether they are becoming more common.

A theme is a connected component of phrases. Two phrases are linked if they co-occur in nearby
sentences far more often than expected by chance, or if they share a word and are both trending up.
Phrases from a boilerplate sentence co-occur only within that sentence, so they form no theme.
Unlike a topic model, this needs no preset theme count, is deterministic, and retains rare themes.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from casedesk.functions import is_true
from casedesk.functions.times import moment
from casedesk.models.phrases import NEGATIONS, extract_phrases
from casedesk.operators.components import with_component
from casedesk.operators.lookups import join_skewed
from casedesk.operators.picking import top_per_key
from casedesk.operators.tasks import repartition_by_row_count
from casedesk.plans.cases import deduplicate_cases
from casedesk.sources.desk import Desk
from casedesk.sources.scratch import materialize, workspace

PERIOD_DAYS = 28
COUNTS = ("texts", "recent_texts", "earlier_texts")

# A phrase is frequent if it appears in at least this share and this number of texts, either
# overall or within one of the two latest periods.
MIN_SUPPORT_SHARE = 0.002
MIN_SUPPORT_TEXTS = 5

# Minimum z-score for significance; set high to account for multiple comparisons.
MIN_SIGNIFICANCE_SCORE = 3.5

# Minimum ratio of observed to expected co-occurrences for an association.
MIN_LIFT = 2.0

# Each phrase is paired with the next few in its text and linked to its top-scoring partners.
COOCCURRENCE_WINDOW = 6
PARTNERS = 2


def complaint_themes(desk: Desk) -> DataFrame:
    """Run `find_themes` on case opening texts, reporting case counts."""
    texts = deduplicate_cases(desk.cases, "opening_text", "opened_at", "complement_id")
    themes = find_themes(
        texts.toDF("text_id", "text", "at", "complement_id"), desk.settings.today
    )
    return themes.withColumnsRenamed(
        {name: name.replace("texts", "cases") for name in COUNTS}
    )


def message_themes(desk: Desk) -> DataFrame:
    """Run `find_themes` on customers' follow-up messages, reporting message counts."""
    texts = join_skewed(
        desk.messages.dropDuplicates(["message_id"]),
        deduplicate_cases(desk.cases, "complement_id"),
        "case_id",
        "left",
        source=desk.cases,
        spread_by=["message_id"],
        census=desk.messages,
    ).select("message_id", "body", "sent_at", "complement_id")
    themes = find_themes(
        texts.toDF("text_id", "text", "at", "complement_id"), desk.settings.today
    )
    return themes.withColumnsRenamed(
        {name: name.replace("texts", "messages") for name in COUNTS}
    )


def find_themes(texts: DataFrame, today: date) -> DataFrame:
    """Return one row per theme, given a unique `text_id`, `text`, time `at` and `complement_id`.

    `theme` is the most frequent of its `phrases`. `main_complement_share` is the share of its texts
    in its most frequent complement; a low value means the complements do not capture the theme.
    `recent_share` and `earlier_share` are the shares of all texts that mention it in the last four
    weeks and in the four before, and `growth_score` is the z-score of their difference.
    `is_boilerplate` flags a phrase not associated with any other phrase, complement or period.
    """
    timestamp = col("at")
    period = timedelta(days=PERIOD_DAYS)
    is_recent = (timestamp >= moment(today - period)) & (timestamp < moment(today))
    is_earlier = (timestamp >= moment(today - 2 * period)) & (
        timestamp < moment(today - period)
    )
    with workspace(texts.sparkSession, "themes") as store:
        text_periods = texts.withColumns({"recent": is_recent, "earlier": is_earlier})
        text_periods = store(text_periods.drop("text", "at"))
        totals = text_periods.agg(*_count_aggregates()).first()
        mentions = store(
            extract_phrases(texts, store).join(text_periods.hint("merge"), "text_id")
        )
        n_mentions = mentions.count()
        phrases = store(_get_frequent_phrases(mentions, n_mentions, totals))
        mentions = join_skewed(
            mentions,
            phrases.select("phrase"),
            "phrase",
            "inner",
            source=phrases,
            spread_by=["text_id"],
        )
        links = _build_cooccurrence_links(mentions, n_mentions, phrases, totals).union(
            _build_trend_links(phrases)
        )
        components = store(
            with_component(phrases.withColumn("node", col("phrase")), links)
        )
        themes = _summarize_themes(
            mentions, n_mentions, components, text_periods
        ).withColumns(_growth_test_columns(totals))
        is_stable = ~is_true(F.abs("growth_score") >= MIN_SIGNIFICANCE_SCORE)
        is_boilerplate = (
            (col("theme") == col("phrases"))
            & ~is_true("has_own_complement")
            & is_stable
        )
        flagged = themes.withColumn("is_boilerplate", is_boilerplate).drop(
            "has_own_complement"
        )
        return materialize(flagged, "themes")


def _deduplicate_per_text(
    mentions: DataFrame, n_mentions: int, column: str
) -> DataFrame:
    return repartition_by_row_count(mentions, ["text_id"], n_mentions).dropDuplicates(
        ["text_id", column]
    )


def _get_frequent_phrases(
    mentions: DataFrame, n_mentions: int, totals: Row
) -> DataFrame:
    counts = (
        _deduplicate_per_text(mentions, n_mentions, "phrase")
        .groupBy("phrase")
        .agg(*_count_aggregates())
    )
    thresholds = {
        name: max(MIN_SUPPORT_TEXTS, MIN_SUPPORT_SHARE * totals[name])
        for name in COUNTS
    }
    support_checks = [col(name) >= threshold for name, threshold in thresholds.items()]
    return counts.filter(greatest(*support_checks)).withColumns(
        _growth_test_columns(totals)
    )


def _build_cooccurrence_links(
    mentions: DataFrame, n_mentions: int, phrases: DataFrame, totals: Row
) -> DataFrame:
    """Link each phrase to those that co-occur most significantly in other nearby sentences."""
    mentions = repartition_by_row_count(mentions, ["text_id"], n_mentions)
    lookahead = (
        Window.partitionBy("text_id")
        .orderBy("place")
        .rowsBetween(1, COOCCURRENCE_WINDOW)
    )
    nearby = mentions.withColumn(
        "near", collect_list(struct("phrase", "sentence")).over(lookahead)
    )
    a = least("phrase", "other.phrase")
    b = greatest("phrase", "other.phrase")
    pairs = (
        nearby.withColumn("other", explode("near"))
        .filter((col("other.sentence") != col("sentence")) & (a != b))
        .groupBy(a.alias("a"), b.alias("b"))
        .agg(count_distinct("text_id").alias("met"))
    )
    pairs = pairs.union(pairs.select("b", "a", "met"))
    text_counts = phrases.select("phrase", "texts")
    scored = pairs.join(text_counts.toDF("a", "of_a"), "a").join(
        text_counts.toDF("b", "of_b"), "b"
    )
    expected = try_divide("of_a", lit(totals.texts)) * col("of_b")
    scored = scored.withColumn("surprise", _excess_z_score(col("met"), expected))
    significant = scored.filter(col("surprise") >= MIN_SIGNIFICANCE_SCORE)
    return top_per_key(
        significant, ["a"], [desc("surprise"), "b"], PARTNERS, "rank"
    ).select("a", "b")


def _build_trend_links(phrases: DataFrame) -> DataFrame:
    """Link trending phrases that share a word, as variants of a new theme may never co-occur."""
    trending = phrases.filter(col("recent_share") > MIN_LIFT**2 * col("earlier_share"))
    content_words = array_except(split("phrase", " "), lit(list(NEGATIONS)))
    phrase_words = trending.select("phrase", explode(content_words).alias("word"))
    return phrase_words.select(
        "phrase", F.min("phrase").over(Window.partitionBy("word"))
    )


def _summarize_themes(
    mentions: DataFrame, n_mentions: int, components: DataFrame, text_periods: DataFrame
) -> DataFrame:
    """Aggregate each component's phrases, text counts and most frequent complement."""
    sorted_phrases = sort_array(collect_list(struct(-col("texts"), "phrase")))["phrase"]
    labels = components.groupBy("component").agg(
        sorted_phrases[0].alias("theme"),
        array_join(sorted_phrases, "; ").alias("phrases"),
    )
    lookup = components.select("phrase", "component")
    theme_mentions = join_skewed(
        mentions, lookup, "phrase", "inner", source=components, spread_by=["text_id"]
    )
    baseline_share = F.count("*") / text_periods.agg(F.count("*")).scalar()
    by_complement = (
        _deduplicate_per_text(theme_mentions, n_mentions, "component")
        .groupBy("component", "complement_id")
        .agg(*_count_aggregates())
        .join(
            text_periods.groupBy("complement_id").agg(baseline_share.alias("usual")),
            "complement_id",
            "left",
        )
    )
    main_complement = F.max(
        when(isnotnull("complement_id"), struct("texts", "complement_id", "usual"))
    )
    z_score = _excess_z_score(
        main_complement["texts"], main_complement["usual"] * F.sum("texts")
    )
    metrics = by_complement.groupBy("component").agg(
        *(F.sum(name).alias(name) for name in COUNTS),
        main_complement["complement_id"].alias("main_complement_id"),
        (main_complement["texts"] / F.sum("texts")).alias("main_complement_share"),
        (z_score >= MIN_SIGNIFICANCE_SCORE).alias("has_own_complement"),
    )
    return labels.join(metrics, "component").drop("component")


def _excess_z_score(observed: Column, expected: Column) -> Column:
    """Return the z-score of an observed versus an expected count, valid for small counts too.

    The result is null if the lift is below `MIN_LIFT`.
    """
    return when(observed >= MIN_LIFT * expected, 2 * (sqrt(observed) - sqrt(expected)))


def _count_aggregates() -> list[Column]:
    counts = (F.count("*"), count_if("recent"), count_if("earlier"))
    return [count.alias(name) for count, name in zip(counts, COUNTS)]


def _growth_test_columns(totals: Row) -> dict[str, Column]:
    """Build the columns of a two-proportion z-test, given each period's total text count."""
    n_recent = totals.recent_texts
    n_earlier = totals.earlier_texts
    recent_share = try_divide("recent_texts", lit(n_recent))
    earlier_share = try_divide("earlier_texts", lit(n_earlier))
    pooled = try_divide(
        col("recent_texts") + col("earlier_texts"), lit(n_recent + n_earlier)
    )
    variance = pooled * (1 - pooled) * (1 / max(n_recent, 1) + 1 / max(n_earlier, 1))
    z_score = try_divide(recent_share - earlier_share, sqrt(variance))
    return {
        "recent_share": recent_share,
        "earlier_share": earlier_share,
        "growth_score": z_score,
        "is_growing": is_true(z_score >= MIN_SIGNIFICANCE_SCORE),
    }
