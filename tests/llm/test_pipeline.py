"""Tests for each stage of the corpus pipeline, using synthetic documents."""

from random import Random

import pytest

import corpus_pipeline
from casedesk.sources.desk import table_path
from casedesk.sources.scratch import materialize
from tests.llm.corpus import replace_random_words, with_clashing_columns, split_words
from tests.llm.test_packing import assert_gapless

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ta", "ri", "mon", "el", "ku", "so", "ven", "ia"]


def random_syllable_text(rng: Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def texts():
    rng = Random(15)
    texts = {doc_id: random_syllable_text(rng, 200) for doc_id in range(30)}
    passage = " ".join(split_words(texts[1])[20:90])
    texts |= {
        40: None,
        41: "",
        42: "12 34",
        43: "дети играют в саду",
        None: random_syllable_text(rng, 60),
    }
    texts |= {50: texts[0], 51: replace_random_words(rng, texts[0], 2)}
    return texts | {
        60: f"{random_syllable_text(rng, 80)}\n{passage}",
        61: passage,
        62: random_syllable_text(rng, 9000),
    }


@pytest.fixture(scope="module")
def outputs(spark, texts):
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, "xx", sources[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = with_clashing_columns(spark.createDataFrame([*rows, rows[2]], SCHEMA))
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"), "stage")
    return results


def ids(docs):
    return sorted(row.doc_id for row in docs.dropna(subset="doc_id").collect())


def test_all_stages_except_last_preserve_schema(outputs):
    *document_dfs, _ = outputs.values()
    assert all(docs.dtypes == outputs["input"].dtypes for docs in document_dfs)
    assert outputs["source_mixing"].first().n_removed == "mine"


def test_each_filter_drops_only_expected_documents(outputs):
    assert ids(outputs["language_id"]) == sorted([*range(30), 2, 50, 51, 60, 61, 62])
    assert ids(outputs["jaccard_join"]) == [*range(30), 60, 61, 62]
    assert ids(outputs["substring_dedup"]) == [*range(30), 60, 62]


def test_substring_dedup_removes_only_duplicate_passage(outputs, texts):
    for row in outputs["substring_dedup"].collect():
        expected = (
            texts[60].partition("\n")[0] + "\n"
            if row.doc_id == 60
            else texts[row.doc_id]
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_packs_every_sampled_document_copy(outputs):
    mixed_ids = ids(outputs["source_mixing"])
    packed_df = outputs["best_fit_packing"]
    assert len(set(mixed_ids)) < len(mixed_ids) and set(mixed_ids) < set(
        ids(outputs["substring_dedup"])
    )
    assert ids(packed_df.filter("piece = 0")) == mixed_ids
    assert_gapless(packed_df.collect(), 4096)


def test_filtering_on_udf_result_evaluates_udf_once(spark, outputs, capsys):
    corpus_pipeline.cut_repeated_passages(
        spark, outputs["jaccard_join"], "unused"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
