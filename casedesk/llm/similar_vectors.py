"""Near-duplicate embeddings: LSH finds candidate pairs and exact cosine similarity verifies them.

Identical vectors are hashed once. Only IDs are shuffled to buckets; vectors are joined in only for
buckets that contain a candidate pair. Large buckets are split into tiles of bounded size. Each tile
emits link counts and a spanning forest, so a large group's pairs are never materialized as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from casedesk.llm.arrays import chunk_slices, rebatch_by_key
from casedesk.llm.cross_polytope import CrossPolytopeTables, normalize_rows
from casedesk.llm.frames import n_rows, label_components, use_small_batches
from casedesk.llm.tiles import UnionFind, sort_by_tile, iter_tiles, assign_tiles
from casedesk.operators.skew import join_totals
from casedesk.sources.scratch import Store, materialize, workspace

# Vectors are rotated in chunks of this many components.
CHUNK_COMPONENTS = 1 << 19

REPORT_SCHEMA = "vec_id long, n_links long, root long"


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    recall: float = 0.999,
    n_probes: int = 8,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same dimension and `within` value at cosine similarity >= `threshold`.

    Pairs below the threshold (in double precision) are never linked. A pair exactly at the
    threshold is found with probability `recall`, and more similar pairs with higher probability.
    A row is never linked if its `within` is null, or its `embedding` is null, empty, zero or has a
    null or non-finite component.

    Returns one row per `vec_id` with `n_links` (number of other vectors linked directly),
    `component_id` (the minimum ID in its connected component) and `kept` (whether `component_id`
    equals `vec_id`). Other columns are ignored. Rows that share an ID are deduplicated
    deterministically; rows with a null ID are dropped.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("Expected 0 < threshold <= 1 and 0 < recall < 1.")
    use_small_batches(embeddings.sparkSession)
    hashed = _with_scope_and_digest(embeddings, col(within) if within else lit(0))
    with workspace(embeddings.sparkSession, "vectors") as store:
        id_digests = store(
            hashed.groupBy("vec_id").agg(F.min("digest").alias("digest"))
        )
        digest_groups = (
            id_digests.dropna()
            .groupBy("digest")
            .agg(F.min("vec_id").alias("node"), n_rows())
        )
        digest_groups = store(digest_groups.withColumn("copies", col("n_rows")))
        representatives = digest_groups.select(
            col("node").alias("vec_id"), "digest", "copies"
        )
        vectors = hashed.join(representatives, ["vec_id", "digest"]).dropDuplicates(
            ["vec_id", "digest"]
        )
        vectors = store(vectors.drop("digest"))

        n_vectors, max_dimensions = vectors.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        tables = CrossPolytopeTables.planned(
            n_vectors, max_dimensions or 1, threshold, recall, n_probes, seed
        )
        verify_fn = partial(_verify_tiles, tables=tables, threshold=threshold)
        tile_results = store(
            _tiles(vectors, tables, tile_rows, store).mapInArrow(
                verify_fn, REPORT_SCHEMA
            )
        )
        link_counts = tile_results.groupBy(col("vec_id").alias("node")).agg(
            F.sum("n_links").alias("near")
        )
        components = label_components(
            tile_results.select("vec_id", "root").toDF("a", "b"), store
        )
        digest_groups = store(
            digest_groups.join(link_counts, "node", "left").join(
                components, "node", "left"
            )
        )

        component_id = coalesce("component_id", "node", "vec_id")
        result = join_totals(
            id_digests, digest_groups, "digest", ["vec_id"], "left"
        ).select(
            "vec_id",
            (coalesce("copies", lit(1)) - 1 + coalesce("near", lit(0))).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
        return materialize(result, "near-vectors")


def _with_scope_and_digest(embeddings: DataFrame, within: Column) -> DataFrame:
    """Add the blocking key `scope` and a 128-bit `digest`, which is null for invalid rows."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = within.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest_parts = (
        xxhash64(lit(part), within, vector).alias(part) for part in ("high", "low")
    )
    return embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        when(is_valid, struct(*digest_parts)).alias("digest"),
        xxhash64(within, size(vector)).alias("scope"),
        vector,
    )


def _tiles(
    vectors: DataFrame, tables: CrossPolytopeTables, tile_rows: int, store: Store
) -> DataFrame:
    """Assign vectors to tiles that pair each query with every candidate that has a greater ID.

    Rows are sorted by `tile`. `host` marks the candidates, and `earlier` lists the buckets that
    the vector probed in previous tables.
    """
    probe_udf = arrow_udf(
        lambda vector, scope: _probe_buckets(vector, scope, tables), "array<long>"
    )
    vectors = store(vectors.withColumn("probed", probe_udf("embedding", "scope")))
    probes = vectors.select("vec_id", posexplode("probed").alias("place", "bucket"))
    probe_index = col("place") % tables.n_probes
    probes = probes.withColumns(
        {"at_home": probe_index == 0, "n_earlier": col("place") - probe_index}
    )
    buckets = probes.groupBy("bucket").agg(
        F.min("vec_id").alias("first_guest"),
        F.max(when(col("at_home"), col("vec_id"))).alias("last_host"),
        ceil(count("*") / tile_rows).alias("guest_slices"),
        ceil(count_if("at_home") / tile_rows).alias("host_slices"),
        n_rows(),
    )
    buckets = store(buckets.filter(col("first_guest") < col("last_host")))
    assignments = assign_tiles(
        join_totals(probes, buckets, "bucket", ["vec_id"]),
        "vec_id",
        is_guest=col("vec_id") < col("last_host"),
        is_host=col("at_home") & (col("vec_id") > col("first_guest")),
    )
    tiled_vectors = assignments.select("tile", "host", "n_earlier", "vec_id").join(
        vectors, "vec_id"
    )
    earlier_probes = F.slice("probed", 1, col("n_earlier")).alias("earlier")
    return sort_by_tile(
        tiled_vectors.select(
            "tile", "host", "vec_id", "copies", "embedding", earlier_probes
        )
    )


def _probe_buckets(
    vectors: pa.ListArray, scopes: pa.Array, tables: CrossPolytopeTables
) -> pa.ListArray:
    """Return the buckets each vector probes, in table order. Each scope has separate buckets."""
    parts = []
    for rows in chunk_slices([tables.dimensions] * len(vectors), CHUNK_COMPONENTS):
        normalized = _unit_vectors(vectors[rows], tables.dimensions)
        parts.append(
            np.hstack(
                [tables.probes(normalized, table) for table in range(tables.n_tables)]
            )
        )
    buckets = np.vstack(parts).view(np.int64) ^ scopes.to_numpy()[:, None]
    offsets = np.arange(0, buckets.size + 1, buckets.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, buckets.reshape(-1))


def _unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    padded = np.zeros((len(vectors), dimensions))
    value_mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    padded[value_mask] = vectors.flatten().to_numpy()
    return normalize_rows(padded)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], tables: CrossPolytopeTables, threshold: float
) -> Iterator[pa.RecordBatch]:
    for assignments in rebatch_by_key(batches, "tile"):
        ids, first_rows, nodes = np.unique(
            assignments["vec_id"].to_numpy(), return_index=True, return_inverse=True
        )
        normalized = _unit_vectors(
            assignments["embedding"].take(first_rows).combine_chunks(),
            tables.dimensions,
        )
        copies = assignments["copies"].to_numpy()[first_rows]
        earlier_probes = assignments["earlier"].combine_chunks()
        n_links = np.zeros(len(ids), np.int64)
        forest = UnionFind(len(ids))
        for query_rows, candidate_rows in iter_tiles(assignments):
            queries = nodes[query_rows]
            candidates = nodes[candidate_rows]
            is_match = (normalized[queries] @ normalized[candidates].T >= threshold) & (
                queries[:, None] < candidates
            )
            # Count each pair only in the first table that finds it.
            probes_by_side = (
                _probes_by_table(earlier_probes, rows, tables.n_probes)
                for rows in (query_rows, candidate_rows)
            )
            for query_probes, candidate_probes in zip(*probes_by_side):
                if is_match.any():
                    is_match &= ~_probe_matches(query_probes, candidate_probes[:, 0])
            rows, columns = np.nonzero(is_match)
            a, b = queries[rows], candidates[columns]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            forest.link(a, b)
        linked = np.flatnonzero(n_links)
        yield pa.record_batch(
            {
                "vec_id": ids[linked],
                "n_links": n_links[linked],
                "root": ids[forest.roots(linked)],
            }
        )


def _probes_by_table(
    probes: pa.ListArray, rows: np.ndarray, n_probes: int
) -> np.ndarray:
    return (
        probes.take(rows)
        .values.to_numpy()
        .reshape(len(rows), -1, n_probes)
        .swapaxes(0, 1)
    )


def _probe_matches(probes: np.ndarray, primary_buckets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating which rows of `probes` contain each primary bucket.

    Buckets are deduplicated first, since near-duplicates have few distinct primary buckets.
    """
    unique_buckets, inverse = np.unique(primary_buckets, return_inverse=True)
    return (probes[:, :, None] == unique_buckets).any(axis=1).take(inverse, axis=1)
