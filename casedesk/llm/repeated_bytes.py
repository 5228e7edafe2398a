"""Suffix-array deduplication: remove long byte strings that occur more than once in the corpus.

An index of the whole corpus would not fit in one task. Windows are therefore partitioned by
minimizer, which co-locates identical windows, and each size-bounded block gets its own suffix array
and Burrows-Wheeler transform. Longest common prefix (LCP) lengths are computed from the transform
by breadth-first backward extension of intervals, shortest first, stopping at the minimum length
(after Beller, Gog, Ohlebusch and Schnattinger, 2013).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, struct, substring

from casedesk.llm.arrays import (
    mix64,
    chunk_slices,
    concat_ranges,
    find_runs,
    rebatch_by_key,
    window_hashes,
    window_minima,
)
from casedesk.llm.burrows_wheeler import MAX_BLOCK_SIZE, lcp_array, suffix_array
from casedesk.llm.frames import (
    nondeterministic_arrow_udf,
    n_rows,
    unnest_rows,
    use_small_batches,
)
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
from casedesk.llm.words import utf8
from casedesk.operators.skew import find_hot_keys_from_counts, join_salted, join_totals
from casedesk.sources.scratch import Store, materialize, workspace

# Long texts are hashed in chunks of this many windows.
CHUNK_WINDOWS = 1 << 16

# `choices` shrinks by this factor each time oversized anchor groups are repartitioned.
NARROWING = 18

MATCH_SCHEMA = "anchor long, digest long, offset int, n_found int"
REMOVAL_SCHEMA = "kept binary, n_spans long"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, max_block_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Texts are UTF-8. All occurrences are removed, within or across documents, overlapping or not.
    Substrings never span documents and are matched against the original input. `max_block_bytes`
    limits the bytes covered by each index; it affects performance but never the result.

    Returns every input row with `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and
    `kept_bytes`, overwriting columns of the same names. Removal may split a character, so
    `kept_bytes` is binary. Null text is treated as empty. A duplicate row counts as another
    occurrence of its text. Rows with a null `doc_id` are excluded from matching and left intact.
    """
    if not 0 < min_length <= max_block_bytes <= MAX_BLOCK_SIZE:
        raise ValueError(
            f"Expected 0 < min_length <= max_block_bytes <= {MAX_BLOCK_SIZE}."
        )
    use_small_batches(docs.sparkSession)
    keyed_docs = with_text_key(docs)
    data = col("row.text").cast("binary")
    texts = keyed_docs.filter(
        col("text_id").isNotNull() & (F.length(data) >= min_length)
    )
    texts = texts.select(
        *TEXT_KEY, data.alias("data"), lit(1).cast("long").alias("copies")
    )
    with workspace(docs.sparkSession, "byte-segments") as store:
        choices = min_length - min_length // 4
        duplicates = _repeated_windows(
            texts, min_length, choices, max_block_bytes, store
        )
        duplicates = materialize(duplicates, "repeated-bytes")

    removal = nondeterministic_arrow_udf(
        lambda *args: _remove_spans(*args, min_length),
        REMOVAL_SCHEMA,
        "row.text",
        "places",
    )
    n_bytes = coalesce(F.length(data), lit(0)).cast("long")
    return unnest_rows(
        with_positions(keyed_docs, duplicates, "left").withColumn("cut", removal),
        n_bytes=n_bytes,
        n_removed=n_bytes - F.length("cut.kept"),
        n_spans=col("cut.n_spans"),
        kept_bytes=col("cut.kept"),
    )


def _repeated_windows(
    texts: DataFrame, window: int, choices: int, max_block_bytes: int, store: Store
) -> DataFrame:
    """Find runs of windows that occur more than once, weighting each text by its `copies`.

    A window's anchor is the minimum hash of its `choices` equal-length substrings. If an anchor's
    variants exceed the block size, they are processed recursively as separate texts, with fewer
    and therefore longer substrings. With one choice the anchor covers the whole window, so no
    group is oversized.
    """
    segment_fn = partial(_segments, window=window, choices=choices)
    segments = store(
        texts.mapInArrow(segment_fn, f"{SEGMENT_SCHEMA}, copies long, sightings long")
    )
    anchors = segments.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings"), n_rows()
    )
    anchors = store(anchors.filter(col("sightings") > 1).drop("sightings"))
    candidates = store(
        join_totals(segments.drop("sightings"), anchors, "anchor", POSITION_KEY)
    )

    variants = store(_variants(candidates, texts, window))
    sizes = store(
        variants.groupBy("anchor").agg(F.sum(F.length("data")).alias("size"), n_rows())
    )
    with_sizes = join_totals(variants, sizes, "anchor", ["digest"])
    fits_block = (col("size") <= max_block_bytes) | lit(choices == 1)
    blocks = (
        with_sizes.filter(fits_block)
        .drop("size")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    search_fn = partial(_search_blocks, window=window, max_block_bytes=max_block_bytes)
    matches = store(blocks.mapInArrow(search_fn, MATCH_SCHEMA))
    if not sizes.filter(~fits_block).isEmpty():
        oversized = store(
            with_sizes.filter(~fits_block).withColumnsRenamed(
                dict(zip(VARIANT_KEY, TEXT_KEY))
            )
        )
        next_choices = max(1, choices // NARROWING)
        matches = matches.union(
            _repeated_windows(oversized, window, next_choices, max_block_bytes, store)
        )

    hot_keys = find_hot_keys_from_counts(variants, VARIANT_KEY, col("copies"))
    return join_salted(
        candidates, matches, VARIANT_KEY, "inner", hot_keys, POSITION_KEY
    ).select(
        *TEXT_KEY,
        (col("start") + col("offset")).alias("start"),
        col("n_found").alias("n_windows"),
    )


def _variants(segments: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return one row per variant, with its total `copies` and the bytes of one occurrence."""
    first_position = F.min(struct(*TEXT_KEY, "start", "n_windows")).alias("place")
    variants = segments.groupBy(*VARIANT_KEY).agg(
        F.sum("copies").alias("copies"), first_position
    )
    positions = variants.select(*VARIANT_KEY, "copies", "place.*")
    source_texts = with_positions(texts.select(*TEXT_KEY, "data"), positions)
    content = substring("data", col("start") + 1, col("n_windows") + window - 1)
    exploded = source_texts.dropDuplicates(TEXT_KEY).select("data", inline("places"))
    return exploded.select(*VARIANT_KEY, "copies", content.alias("data"))


def _segments(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = [
            np.array(list(_segment_text(data, window, choices)))
            for data in utf8(batch["data"])
        ]
        start, n_windows, anchor, digest, occurrences = np.concatenate(segments).T
        source_rows = batch.select([*TEXT_KEY, "copies"]).take(
            np.repeat(np.arange(len(segments)), [len(rows) for rows in segments])
        )
        yield pa.record_batch(
            {
                **{name: source_rows[name] for name in TEXT_KEY},
                "start": start.astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "anchor": anchor,
                "digest": digest,
                "copies": source_rows["copies"],
                "sightings": source_rows["copies"].to_numpy() * occurrences,
            }
        )


def _segment_text(data: bytes, window: int, choices: int) -> Iterator[tuple[int, ...]]:
    """Yield a text's segments, each with the total occurrences of its anchor in the same chunk.

    The count detects text that repeats within a single segment.
    """
    for chunk_start in range(0, len(data) - window + 1, CHUNK_WINDOWS):
        chunk = data[chunk_start : chunk_start + CHUNK_WINDOWS + window - 1]
        hashes = _string_hashes(chunk, window - choices + 1).view(np.int64)
        minima = window_minima(hashes, choices)
        starts, lengths = find_runs(minima)
        anchors = minima[starts]
        low_hashes = np.sort(hashes[hashes <= anchors.max()])
        occurrences = low_hashes.searchsorted(
            anchors, "right"
        ) - low_hashes.searchsorted(anchors)
        runs = np.column_stack([starts, lengths, anchors, occurrences])
        for run_start, length, anchor, n_occurrences in runs.tolist():
            for start in range(run_start, run_start + length, choices):
                count = min(choices, run_start + length - start)
                digest = xxhash.xxh3_64_intdigest(
                    chunk[start : start + count + window - 1]
                )
                yield chunk_start + start, count, anchor, digest - 2**63, n_occurrences


def _string_hashes(data: bytes, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    ngrams = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    return window_hashes(mix64(ngrams.astype(np.uint64)), length, covered=width)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], window: int, max_block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "anchor"):
        data = utf8(table["data"])
        anchors, digests, copies = (
            table[name].to_numpy() for name in (*VARIANT_KEY, "copies")
        )
        group_starts, _ = find_runs(anchors)
        sizes = np.add.reduceat([len(variant) for variant in data], group_starts)
        bounds = np.append(group_starts, len(data))
        for groups in chunk_slices(sizes.tolist(), max_block_bytes):
            rows = slice(bounds[groups.start], bounds[groups.stop])
            variant_indices, offsets, counts = _search_block(
                data[rows], copies[rows], window
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[rows][variant_indices],
                    "digest": digests[rows][variant_indices],
                    "offset": offsets.astype(np.int32),
                    "n_found": counts.astype(np.int32),
                }
            )


def _search_block(
    variants: list[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the variant index, offset and length of each run of repeated windows in a block."""
    text = np.frombuffer(b"".join(variants), np.uint8)
    lengths = np.array([len(variant) for variant in variants])
    variant_starts = np.cumsum(lengths) - lengths
    n_windows = lengths - window + 1
    # Windows that cross a variant boundary get zero weight, so no separators are needed.
    weights = np.zeros(len(text), np.int64)
    weights[concat_ranges(variant_starts, n_windows)] = np.repeat(copies, n_windows)

    suffixes = suffix_array(text, window)
    group_ids = np.cumsum(lcp_array(text[suffixes - 1], window) < window)
    occurrences = np.bincount(group_ids, weights[suffixes])
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffixes] = occurrences[group_ids] > 1
    is_repeated &= weights > 0

    variant_indices = np.repeat(np.arange(len(variants)), lengths)
    starts, counts = find_runs(is_repeated, variant_indices)
    starts, counts = starts[is_repeated[starts]], counts[is_repeated[starts]]
    return (
        variant_indices[starts],
        starts - variant_starts[variant_indices[starts]],
        counts,
    )


def _remove_spans(
    texts: pa.Array, positions: pa.ListArray, window: int
) -> pa.StructArray:
    cleaned_texts, n_spans = [], []
    for data, spans in zip(utf8(texts), covered_spans(positions, window)):
        cleaned_texts.append(b"".join(data[gap] for gap in gaps(spans, len(data))))
        n_spans.append(len(spans))
    columns = [pa.array(cleaned_texts, pa.binary()), pa.array(n_spans, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["kept", "n_spans"])
