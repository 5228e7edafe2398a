"""Segment texts into recurring phrases using collocation detection.

Two adjacent words form a collocation if one of them mostly occurs next to the other. Texts are
split between all other word pairs. Stop words and courtesy phrases are removed first.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    least,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    zeroifnull,
)

from casedesk.models.features import tokenize
from casedesk.operators.lookups import join_skewed
from casedesk.operators.tasks import repartition_by_row_count
from casedesk.sources.scratch import Store

# A bigram is a collocation if it accounts for at least this share of the rarer word's occurrences
# and appears at least this many times.
MIN_COLLOCATION_SHARE = 0.6
MIN_COLLOCATION_COUNT = 3

SENTENCE_ENDS = (".", "!", "?", "\n")
CLAUSE_DELIMITERS = (",", ";", ":")

# These stop words are kept because they negate the meaning of a phrase.
NEGATIONS = ("não", "nem", "sem")

# Portuguese greetings, thanks and sign-offs.
COURTESY_PATTERNS = (
    *(
        "bom dia",
        "boa tarde",
        "boa noite",
        "olá",
        "oi",
        "prezad[oa]s?",
        "senhor(?:es|as?)?",
    ),
    *(
        "por favor",
        "por gentileza",
        "obrigad[oa]",
        "grat[oa]",
        "agradeço(?: a atenção)?",
    ),
    *("atenciosamente", "cordialmente", "saudações", "abraços?"),
)


def extract_phrases(texts: DataFrame, store: Store) -> DataFrame:
    """Return one row per `phrase` occurrence in `text`, keyed by `text_id`, `sentence`, `place`."""
    tokens = store(_tokens(texts))
    previous_tokens = concat(array(lit(".")), "tokens")
    pairs = posexplode(
        arrays_zip(previous_tokens.alias("previous"), col("tokens").alias("token"))
    )
    bigrams = tokens.select("text_id", pairs.alias("place", "pair")).filter(
        "pair.token IS NOT NULL"
    )
    collocations = store(_find_collocations(bigrams))
    flagged = join_skewed(
        bigrams,
        collocations,
        "pair",
        "left",
        source=collocations,
        spread_by=["text_id"],
    )
    (n_tokens,) = tokens.agg(zeroifnull(F.sum(array_size("tokens")))).first()
    flagged = repartition_by_row_count(flagged, ["text_id"], n_tokens)

    token = col("pair.token")
    window = Window.partitionBy("text_id").orderBy("place")
    numbered = flagged.select(
        "text_id",
        struct("place", token).alias("word"),
        count_if(token.isin(*SENTENCE_ENDS)).over(window).alias("sentence"),
        count_if(col("sticks").isNull()).over(window).alias("place"),
    ).filter(~col("word.token").isin(*SENTENCE_ENDS, *CLAUSE_DELIMITERS))
    phrase = array_join(sort_array(collect_list("word"))["token"], " ").alias("phrase")
    occurrences = numbered.groupBy("text_id", "sentence", "place").agg(phrase)
    return occurrences.filter(~col("phrase").isin(*NEGATIONS))


def _tokens(texts: DataFrame) -> DataFrame:
    cleaned = regexp_replace(
        "text", rf"(?iU)\b(?:{'|'.join(COURTESY_PATTERNS)})\b", ","
    )
    tokenized = texts.select(
        "text_id", tokenize(cleaned, *SENTENCE_ENDS, *CLAUSE_DELIMITERS).alias("all")
    )
    stop_words = set(StopWordsRemover.loadDefaultStopWords("portuguese")) - set(
        NEGATIONS
    )
    remover = StopWordsRemover(
        inputCol="all",
        outputCol="tokens",
        stopWords=sorted(stop_words),
        caseSensitive=True,
    )
    return remover.transform(tokenized).drop("all")


def _find_collocations(bigrams: DataFrame) -> DataFrame:
    bigram_counts = bigrams.groupBy("pair.previous", "pair.token").count()
    token_counts = (
        bigram_counts.filter(~col("token").isin(*SENTENCE_ENDS, *CLAUSE_DELIMITERS))
        .groupBy("token")
        .sum("count")
    )
    return (
        bigram_counts.filter(col("count") >= MIN_COLLOCATION_COUNT)
        .join(token_counts.toDF("previous", "previous_uses"), "previous")
        .join(token_counts.toDF("token", "token_uses"), "token")
        .filter(
            col("count") >= MIN_COLLOCATION_SHARE * least("previous_uses", "token_uses")
        )
        .select(struct("previous", "token").alias("pair"), lit(True).alias("sticks"))
    )
