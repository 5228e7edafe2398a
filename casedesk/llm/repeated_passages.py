"""Substring deduplication: keep a long passage only in the first document that contains it.

Recompression assigns each window of words a high-level symbol as its anchor. Anchors shared by
multiple documents identify candidate duplicates. Identical segments need no further verification;
when different segments share an anchor, their windows are verified individually.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from casedesk.llm.arrays import concat_ranges, find_runs, window_hashes
from casedesk.llm.frames import (
    nondeterministic_arrow_udf,
    n_rows,
    unnest_rows,
    use_small_batches,
)
from casedesk.llm.recompression import window_anchors
from casedesk.llm.segments import (
    POSITION_KEY,
    SEGMENT_SCHEMA,
    TEXT_KEY,
    VARIANT_KEY,
    covered_spans,
    gaps,
    with_text_key,
    with_positions,
)
from casedesk.llm.words import hashed_words, utf8, word_boundaries
from casedesk.operators.skew import join_totals
from casedesk.sources.scratch import Store, materialize, workspace

WINDOW_SCHEMA = "text_id long, text_hash long, start int, anchor long, fingerprint long"
REMOVAL_SCHEMA = "kept binary, n_words long, n_removed long"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller ID.

    Words are compared exactly, ignoring the whitespace between them, and windows are matched
    against the original input. Passages repeated only within one document are kept.

    Returns every input row with the deduplicated `text`, `n_words` (before removal) and
    `n_removed`, overwriting columns of the same names. Words are removed with their trailing
    whitespace; everything else is preserved. Null text stays null and has zero words. Rows with
    the same `doc_id` are not deduplicated against each other. Rows with a null `doc_id` are
    excluded from matching and left intact.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    use_small_batches(docs.sparkSession)
    keyed_docs = with_text_key(docs)
    texts = keyed_docs.filter(col("text_id").isNotNull()).select(*TEXT_KEY, "row.text")
    with workspace(docs.sparkSession, "word-segments") as store:
        duplicates = materialize(
            _duplicate_windows(texts, window, store), "repeated-passages"
        )

    removal = nondeterministic_arrow_udf(
        lambda *args: _remove_spans(*args, window), REMOVAL_SCHEMA, "row.text", "places"
    )
    return unnest_rows(
        with_positions(keyed_docs, duplicates, "left").withColumn("cut", removal),
        text=coalesce(col("cut.kept").cast("string"), "row.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
    )


def _duplicate_windows(texts: DataFrame, window: int, store: Store) -> DataFrame:
    """Find runs of windows that also occur in a document with a smaller ID."""
    segments = store(
        texts.mapInArrow(partial(_segments, window=window), SEGMENT_SCHEMA)
    )
    anchors = store(_filter_multi_document_keys(segments, "anchor").drop("first_id"))
    candidates = store(join_totals(segments, anchors, "anchor", POSITION_KEY))

    variants = store(
        candidates.groupBy(*VARIANT_KEY).agg(
            F.min("text_id").alias("first_id"), n_rows()
        )
    )
    with_first_id = store(
        join_totals(candidates, variants, VARIANT_KEY, POSITION_KEY).drop("digest")
    )
    is_duplicate = col("text_id") > col("first_id")

    ambiguous_anchors = store(
        variants.groupBy("anchor").agg(n_rows()).filter(col("n_rows") > 1)
    )
    unverified = join_totals(
        with_first_id.filter(~is_duplicate), ambiguous_anchors, "anchor", POSITION_KEY
    ).drop("first_id")
    source_texts = with_positions(texts, unverified).dropDuplicates(TEXT_KEY)
    windows = store(
        source_texts.mapInArrow(partial(_windows, window=window), WINDOW_SCHEMA)
    )
    shared_fingerprints = store(
        _filter_multi_document_keys(windows, "anchor", "fingerprint")
    )
    verified = join_totals(
        windows, shared_fingerprints, ["anchor", "fingerprint"], POSITION_KEY
    )

    duplicate_segments = with_first_id.filter(is_duplicate).select(
        *POSITION_KEY, "n_windows"
    )
    return duplicate_segments.union(
        verified.filter(is_duplicate).select(*POSITION_KEY, lit(1))
    )


def _filter_multi_document_keys(df: DataFrame, *keys: str) -> DataFrame:
    first_id = F.min("text_id").alias("first_id")
    last_id = F.max("text_id").alias("last_id")
    totals = df.groupBy(*keys).agg(first_id, last_id, n_rows())
    return totals.filter(col("first_id") < col("last_id")).drop("last_id")


def _segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words in hashed_words(batch["text"]):
            counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
            if not counts.any():
                continue
            # An anchor depends only on its window, so multiple texts can be recompressed together.
            positions = concat_ranges(words.bounds[:-1], counts)
            text_indices = np.repeat(np.arange(len(counts)), counts)
            anchors = window_anchors(words.hashes, window)[positions]
            starts, n_windows = find_runs(text_indices, anchors)
            digests = np.add.reduceat(
                window_hashes(words.hashes, window)[positions], starts
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][rows].take(text_indices[starts])
                        for name in TEXT_KEY
                    },
                    "start": (
                        positions[starts] - words.bounds[text_indices[starts]]
                    ).astype(np.int32),
                    "n_windows": n_windows.astype(np.int32),
                    "anchor": anchors[starts].view(np.int64),
                    "digest": digests.view(np.int64),
                }
            )


def _windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words in hashed_words(batch["text"]):
            positions = batch["places"][rows]
            flat_positions = positions.flatten()
            counts = flat_positions.field("n_windows").to_numpy()
            text_indices = np.repeat(
                np.repeat(np.arange(len(positions)), positions.value_lengths()), counts
            )
            starts = concat_ranges(flat_positions.field("start").to_numpy(), counts)
            fingerprints = window_hashes(words.hashes, window)[
                words.bounds[text_indices] + starts
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name][rows].take(text_indices) for name in TEXT_KEY},
                    "start": starts.astype(np.int32),
                    "anchor": np.repeat(
                        flat_positions.field("anchor").to_numpy(), counts
                    ),
                    "fingerprint": fingerprints.view(np.int64),
                }
            )


def _remove_spans(
    texts: pa.Array, positions: pa.ListArray, window: int
) -> pa.StructArray:
    """Return each text's remaining bytes (null if unchanged) and total and removed word counts."""
    cleaned_texts, n_words, n_removed = [], [], []
    for data, spans in zip(utf8(texts), covered_spans(positions, window)):
        starts, _ = word_boundaries(data)
        n_words.append(len(starts))
        n_removed.append(sum(stop - start for start, stop in spans))
        if spans:
            byte_spans = np.append(starts, len(data))[spans].tolist()
            cleaned_texts.append(
                b"".join(data[gap] for gap in gaps(byte_spans, len(data)))
            )
        else:
            cleaned_texts.append(None)
    counts = [pa.array(values, pa.int64()) for values in (n_words, n_removed)]
    columns = [pa.array(cleaned_texts, pa.binary()), *counts]
    return pa.StructArray.from_arrays(columns, ["kept", "n_words", "n_removed"])
