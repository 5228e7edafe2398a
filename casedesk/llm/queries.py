"""Queries that run each corpus operator on a full input table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from casedesk.llm.jaccard_join import near_duplicate_groups
from casedesk.llm.language import identify_language, train_language_model
from casedesk.llm.mixing import cycled_weights, plan_mix
from casedesk.llm.packing import pack_pieces
from casedesk.llm.quality import evaluate_quality
from casedesk.llm.repeated_bytes import remove_repeated_bytes
from casedesk.llm.repeated_passages import remove_repeated_passages
from casedesk.llm.similar_vectors import near_duplicate_vectors
from casedesk.llm.tokens import tokenize_pieces
from casedesk.llm.toxicity import score_toxicity, train_toxicity
from casedesk.llm.url_rules import apply_url_rules
from casedesk.llm.words import normalize_whitespace
from casedesk.sources.desk import table_path

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from `URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(
        _read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.drop("url")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at cosine similarity >= 0.93."""
    return near_duplicate_vectors(
        _read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    return sequence_layout(_read_texts(spark, sf_dir))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have Jaccard similarity >= 0.85."""
    return near_duplicate_groups(
        _read_texts(spark, sf_dir), shingle_words=4, threshold=0.85
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes.

    Returns each document's removal counts and a digest of the remaining bytes.
    """
    deduplicated = remove_repeated_bytes(_read_texts(spark, sf_dir), min_length=400)
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    docs = _read_table(spark, sf_dir, "documents")
    held_out = _fold(3) == 1
    predictions = identify_language(
        _read_texts(spark, sf_dir), train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in earlier documents.

    Returns each document's removal counts and a digest of the remaining text.
    """
    deduplicated = remove_repeated_passages(_read_texts(spark, sf_dir), window=50)
    digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count when sources are mixed by `SOURCE_WEIGHTS`."""
    docs = _read_table(spark, sf_dir, "documents")
    plan = plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and quality flags, relative to its language and source."""
    evaluated = evaluate_quality(_read_table(spark, sf_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reasons = array_join("outliers", ",").alias("outliers")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", reasons)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the `held_out` fifth's labels from training."""
    texts = _read_texts(spark, sf_dir)
    held_out = _fold(5) == 0
    model = train_toxicity(
        texts, _read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(texts, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents. `tokenizer_dir` defaults to the `TOKENIZER_DIR` env variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_words=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
