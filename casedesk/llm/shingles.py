"""Compute shingle sets, exact shingle frequencies and set prefixes under multiple orderings.

Counting with one row per shingle would shuffle several times the corpus size. Instead, documents
are partitioned into chunks of several megabytes. Each chunk sends its distinct shingles as packed
messages to the buckets that count them, and receives replies only for shingles that occur in
multiple documents. A shingle adds at most one entry per chunk to its bucket, however frequent it is.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, zeroifnull

from casedesk.llm.arrays import mix64, find_runs, window_hashes
from casedesk.llm.words import hashed_words

# There are as many buckets as chunks. Chunk size grows with the square root of the corpus size
# (80 MB at 100 TB), so each chunk-to-bucket message covers at least `MESSAGE_BYTES` of text.
MIN_CHUNK_BYTES = 4 << 20
MESSAGE_BYTES = 64

# Per-row overhead added to the text size when sizing chunks.
ROW_BYTES = 64

MESSAGE_SCHEMA = "chunk int, bucket int, codes binary, counts binary"
PROFILE_SCHEMA = """
    doc_id long, n_shingles long, n_private int, digest binary,
    prefix array<long>, other_prefixes array<array<int>>, text string
"""

# A sort key stores the shingle's frequency class in the high bits and its hash in the rest.
CLASS_SHIFT = np.uint64(58)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
    for _, words in hashed_words(pc.ascii_lower(texts)):
        windows = window_hashes(words.hashes, size)
        for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if stop - start < size:
                yield window_hashes(words.hashes[start:stop], stop - start)
            else:
                shingles = np.sort(windows[start : stop - size + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def prefix_profiles(
    docs: DataFrame, size: int, threshold: Fraction, n_orderings: int
) -> DataFrame:
    """Build a prefix-filtering profile (`PROFILE_SCHEMA`) for each row of `docs`.

    Two sets with similarity of at least `threshold` share a shingle among the first
    n - ceil(threshold * n) + 1 of each, under any common ordering. Each ordering sorts rare
    shingles first, binning frequencies by powers of two, and breaks ties with its own hash.
    *Private* shingles, which occur in only one document, always sort first and are only counted.
    `prefix` holds the rest of the prefix under the first ordering; `other_prefixes` holds the
    others, with hashes truncated to 32 bits. A document whose prefix is entirely private cannot
    match another document, so its last four columns are null.
    """
    spark = docs.sparkSession
    n_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0] or 0
    )
    chunk_bytes = max(MIN_CHUNK_BYTES, math.sqrt(n_bytes * MESSAGE_BYTES))
    n_chunks = max(
        math.ceil(n_bytes / chunk_bytes), spark.sparkContext.defaultParallelism
    )

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(n_chunks, partition_col).groupBy(partition_col)

    chunk_id = pmod(F.hash("doc_id", "text"), lit(n_chunks)).alias("chunk")
    chunks = docs.select(chunk_id, col("doc_id").cast("long"), "text")
    messages = repartition_and_group(chunks, "chunk").applyInArrow(
        lambda texts: _build_count_messages(texts, size, n_chunks), MESSAGE_SCHEMA
    )
    replies = repartition_and_group(messages, "bucket").applyInArrow(
        _build_frequency_replies, MESSAGE_SCHEMA
    )
    cogrouped = repartition_and_group(chunks, "chunk").cogroup(
        repartition_and_group(replies, "chunk")
    )
    return cogrouped.applyInArrow(
        lambda texts, chunk_replies: _profiles(
            texts, chunk_replies, size, n_chunks, threshold, n_orderings
        ),
        PROFILE_SCHEMA,
    )


def _bucketed_codes(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each bucket ID above a 32-bit code. Collisions only inflate counts, which is safe."""
    buckets = (shingles >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return (buckets << np.uint64(32) | shingles.astype(np.uint32)).view(np.int64)


def _build_count_messages(texts: pa.Table, size: int, n_buckets: int) -> pa.Table:
    shingles = np.concatenate(list(shingle_sets(texts["text"], size)))
    keys = np.sort(_bucketed_codes(shingles, n_buckets))
    starts, counts = find_runs(keys)
    keys = keys[starts]
    chunks = np.broadcast_to(texts["chunk"][0].as_py(), len(keys))
    return _pack_messages(chunks, keys >> 32, keys, counts)


def _build_frequency_replies(messages: pa.Table) -> pa.Table:
    chunks, buckets, codes, counts = _unpack_messages(messages)
    order = np.argsort(codes)
    starts, lengths = find_runs(codes[order])
    totals = np.empty(len(codes), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.int64), lengths
    )
    is_shared = totals > 1
    # Replies contain the frequency class: 1 for two documents, 2 for up to four, and so on.
    freq_classes = np.ceil(np.log2(totals[is_shared]))
    return _pack_messages(
        chunks[is_shared], buckets[is_shared], codes[is_shared], freq_classes
    )


def _pack_messages(chunks, buckets, codes, counts) -> pa.Table:
    starts, lengths = find_runs(chunks, buckets)
    spans = list(zip(starts.tolist(), (starts + lengths).tolist()))

    def serialize(values: np.ndarray) -> pa.Array:
        values_u32 = values.astype(np.uint32)
        return pa.array(
            [values_u32[start:stop].tobytes() for start, stop in spans], pa.binary()
        )

    headers = [ids[starts].astype(np.int32) for ids in (chunks, buckets)]
    return pa.table(
        [*headers, serialize(codes), serialize(counts)],
        ["chunk", "bucket", "codes", "counts"],
    )


def _unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    lengths = pc.binary_length(messages["codes"]).to_numpy() // 4
    headers = [
        np.repeat(messages[name].to_numpy(), lengths) for name in ("chunk", "bucket")
    ]
    payloads = [b"".join(messages[name].to_pylist()) for name in ("codes", "counts")]
    return headers + [np.frombuffer(payload, np.uint32) for payload in payloads]


def _profiles(
    texts: pa.Table,
    replies: pa.Table,
    size: int,
    n_buckets: int,
    threshold: Fraction,
    n_orderings: int,
) -> pa.Table:
    _, buckets, codes, freq_classes = _unpack_messages(replies.sort_by("bucket"))
    shared_keys = np.append(
        buckets.astype(np.int64) << 32 | codes, np.iinfo(np.int64).max
    )
    rows = []
    for shingles in shingle_sets(texts["text"], size):
        keys = _bucketed_codes(shingles, n_buckets)
        positions = shared_keys.searchsorted(keys)
        shared = np.flatnonzero(shared_keys[positions] == keys)
        row = {"n_shingles": len(shingles), "n_private": len(shingles) - len(shared)}
        prefix_length = len(shared) - math.ceil(threshold * len(shingles)) + 1
        if len(shingles) and prefix_length > 0:
            first, *others = _prefixes(
                shingles[shared],
                freq_classes[positions[shared]],
                prefix_length,
                n_orderings,
            )
            row["digest"] = xxhash.xxh3_128_digest(shingles)
            row["prefix"] = first.view(np.int64)
            row["other_prefixes"] = [prefix.astype(np.int32) for prefix in others]
        rows.append(row)

    column_types = {
        "n_shingles": pa.int64(),
        "n_private": pa.int32(),
        "digest": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "other_prefixes": pa.list_(pa.list_(pa.int32())),
    }
    columns = {
        name: pa.array([row.get(name) for row in rows], column_types[name])
        for name in column_types
    }
    text = pc.if_else(columns["digest"].is_valid(), texts["text"], None)
    return pa.table({"doc_id": texts["doc_id"], **columns, "text": text})


def _prefixes(
    shingles: np.ndarray, freq_classes: np.ndarray, prefix_length: int, n_orderings: int
) -> Iterator[np.ndarray]:
    class_bits = freq_classes.astype(np.uint64) << CLASS_SHIFT
    for ordering in range(n_orderings):
        sort_keys = class_bits | mix64(shingles, ordering) >> (
            np.uint64(64) - CLASS_SHIFT
        )
        yield shingles[np.argsort(sort_keys, kind="stable")[:prefix_length]]
