"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the document schema. The first stage drops null and empty texts; later stages
handle such texts, and null or duplicate ids, as documented by their operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from casedesk.llm.frames import nest_rows, unnest_rows
from casedesk.llm.jaccard_join import near_duplicate_groups
from casedesk.llm.language import filter_by_language_score, train_language_model
from casedesk.llm.mixing import apply_mix, cycled_weights, plan_mix
from casedesk.llm.queries import SOURCE_WEIGHTS, sequence_layout
from casedesk.llm.repeated_passages import remove_repeated_passages
from casedesk.sources.desk import table_path
from casedesk.sources.scratch import materialize, workspace

# An unknown script scores near 0, gibberish about 0.1, a sentence 0.3 and a paragraph over 0.5.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' own labels and drop low-scoring texts."""
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, dropping null ids."""
    groups_df = near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    return docs.join(groups_df.filter("kept"), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; drop documents that lose all words."""
    deduped_df = remove_repeated_passages(
        nest_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    retained_df = deduped_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    return unnest_rows(
        retained_df, text=col("text"), n_chars=length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights; copies keep their id."""
    return apply_mix(docs, plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of every document copy to a position in a training sequence."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing the output of each stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *document_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as materialize_stage:
        for _, stage in document_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
