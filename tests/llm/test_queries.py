"""Test full-table queries on sample data against Python references or held-out labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from casedesk.llm import queries
from casedesk.sources.desk import table_path
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm import test_jaccard_join as jaccard
from tests.llm import test_packing as packing
from tests.llm import test_quality as quality
from tests.llm import test_repeated_bytes as repeated_bytes
from tests.llm import test_repeated_passages as passages
from tests.llm import test_similar_vectors as vectors
from tests.llm.corpus import split_words


@pytest.fixture(scope="module")
def column(sample_folder):
    def read_column(table_name: str, column_name: str) -> dict:
        table = pq.read_table(table_path(sample_folder, table_name))
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.fixture(scope="module")
def texts(column):
    return list(column("documents", "text").items())


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_url_verdicts_returns_one_row_per_page(spark, sample_folder, column):
    verdicts_df = queries.url_verdicts(spark, sample_folder)
    assert verdicts_df.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(row.page_id for row in verdicts_df.collect()) == sorted(
        column("pages", "url")
    )


def test_near_duplicate_embeddings_match_brute_force(spark, sample_folder, column):
    inputs = (
        np.array([*column("embeddings", name).values()])
        for name in ("embedding", "label")
    )
    result_df = queries.near_duplicate_embeddings(spark, sample_folder)
    assert collect_sorted(result_df) == vectors.by_brute_force(*inputs, 0.93)


def test_packed_sequences_preserve_all_tokens_and_are_nearly_full(
    spark, sample_folder, texts
):
    chunks = queries.packed_sequences(spark, sample_folder).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        offsets = range(0, len(token_ids), 4096)
        expected += [(doc_id, i, zlib.crc32(token_ids[i : i + 4096])) for i in offsets]
    assert_same_rows(
        [(row.doc_id, row.start, row.ids_crc32) for row in chunks], expected
    )
    assert (
        packing.assert_gapless(chunks, 4096)
        < sum(row.length for row in chunks) / 4096 + 2
    )


def test_near_duplicate_documents_match_brute_force(spark, sample_folder, texts):
    result_df = queries.near_duplicate_documents(spark, sample_folder)
    assert_same_rows(result_df.collect(), jaccard.brute_force_reference(texts, 4, 0.85))


def test_repeated_bytes_match_brute_force(spark, sample_folder, texts):
    expected = [
        (*row, sha256(data)) for *row, data in repeated_bytes.by_brute_force(texts, 400)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_folder).collect(), expected)


def test_repeated_passages_match_brute_force(spark, sample_folder, texts):
    reference_rows = passages.by_brute_force(texts, 50)
    expected = [
        (*row, sha256(" ".join(words).encode())) for *row, words in reference_rows
    ]
    assert_same_rows(
        queries.repeated_passages(spark, sample_folder).collect(), expected
    )


def test_language_accuracy_on_held_out_set(spark, sample_folder, column):
    languages = column("documents", "lang")
    held_out = (
        queries.document_languages(spark, sample_folder).where("held_out").collect()
    )
    expected_ids = {
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert {row.doc_id for row in held_out} == expected_ids
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.98


def test_source_mix_meets_targets_within_tolerance(spark, sample_folder, texts):
    plan = queries.source_mix(spark, sample_folder).toPandas()
    assert dict(zip(plan.doc_id, plan["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts
    }
    sources = plan.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_document_quality_matches_reference_counts_and_labels(
    spark, sample_folder, column, texts
):
    actual = queries.document_quality(spark, sample_folder).collect()
    counts = [(doc_id, *quality.counted(text)) for doc_id, text in texts]
    assert_same_rows(
        [row[:6] for row in actual], [(*row[:4], *row[5:]) for row in counts]
    )
    labels = column("labels", "quality")
    labelled_rows = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled_rows]) >= 0.97


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(
    spark, sample_folder, column
):
    labels = column("labels", "toxic")
    scored = queries.document_toxicity(spark, sample_folder).where("held_out").collect()
    pairs = np.array(
        [(row.predicted, labels[row.doc_id]) for row in scored if row.doc_id in labels]
    )
    predicted, actual = pairs.T
    assert (
        predicted[actual == 1].mean() >= 0.6 and predicted[actual == 0].mean() <= 0.02
    )
