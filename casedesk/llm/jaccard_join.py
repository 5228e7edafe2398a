"""Near-duplicate document clustering by Jaccard similarity of word shingles.

The similarity join uses prefix filtering with multiple global orderings (Rong et al., 2013).
Candidate pairs share a prefix shingle under the first ordering. A pair must then pass the size
filter and share a prefix shingle under every ordering before its sets are compared. The filters
produce no false negatives.

A large cluster of near-duplicates has far more pairs than are needed to connect it, so each
document is first compared with only one *hub* document per prefix shingle. After that, only
documents that are still in different groups are compared, in tiles of bounded size.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from casedesk.llm.arrays import rebatch_by_key
from casedesk.llm.frames import n_rows, label_components, use_small_batches
from casedesk.llm.shingles import prefix_profiles, shingle_sets
from casedesk.llm.tiles import UnionFind, sort_by_tile, iter_tiles, assign_tiles
from casedesk.operators.lookups import join_skewed
from casedesk.operators.skew import join_totals
from casedesk.sources.scratch import Store, materialize, workspace

# Approximate limits on documents and shingles per side of a tile, whichever is reached first.
SLICE_DOCUMENTS = 512
SHINGLES_PER_SLICE = 1 << 20

# Sets are intersected as indicator matrices, this many shingles at a time.
MATRIX_COLUMNS = 4096


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, n_orders: int = 3
) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least `threshold`.

    A shingle set holds the distinct n-grams of `shingle_words` words, with ASCII letters
    lowercased. A shorter text is a single shingle; a null or blank text has none and never matches.
    The threshold is converted to the nearest simple fraction and compared using integer
    arithmetic, so a pair exactly at the threshold matches.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum ID in the connected component) and
    `kept` (whether that is the document's own ID) for every input row; other columns are ignored.
    Rows with the same `doc_id` belong to the same group. A row with a null `doc_id` never matches
    and has null `component_id` and `kept`.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or n_orders < 1:
        raise ValueError(
            "Expected 0 < threshold <= 1, and at least one word and one order."
        )
    use_small_batches(docs.sparkSession)
    min_jaccard = Fraction(threshold).limit_denominator()
    with workspace(docs.sparkSession, "jaccard") as store:
        profiles = store(prefix_profiles(docs, shingle_words, min_jaccard, n_orders))
        keys = ["digest", "doc_id"]
        valid = profiles.dropna(subset=keys)
        first_ids = store(
            valid.groupBy("digest").agg(F.min("doc_id").alias("first_id"), n_rows())
        )
        sets = store(
            valid.join(first_ids.drop("n_rows").toDF(*keys), keys).dropDuplicates(keys)
        )
        verify = partial(
            _verified, sets=sets, size=shingle_words, least=min_jaccard, store=store
        )

        postings = store(_postings_with_hubs(sets, store))
        groups = store(
            label_components(
                verify(_hub_candidate_buckets(postings, min_jaccard)), store
            )
        )
        cross_edges = verify(
            _cross_group_candidate_buckets(postings, groups, min_jaccard, store)
        )

        duplicates = join_totals(valid.select(*keys), first_ids, "digest", ["doc_id"])
        edges = store(
            cross_edges.union(groups).union(duplicates.select("doc_id", "first_id"))
        )
        components = label_components(edges, store).withColumnRenamed("node", "doc_id")
        component_id = coalesce("component_id", "doc_id")
        result = profiles.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def _postings_with_hubs(sets: DataFrame, store: Store) -> DataFrame:
    """Build one posting per document and prefix `shingle`, joined to that shingle's `hub` posting.

    `remaining` is an upper bound on the overlap with a document whose first shared shingle is this
    one. The hub is the document with the fewest private shingles, which makes it the most central
    among edited copies. The hub's own posting is excluded.
    """
    remaining = (col("n_shingles") - col("n_private") - col("place")).alias("remaining")
    posting_cols = ["n_private", "doc_id", "n_shingles"]
    exploded = sets.select(
        *posting_cols, posexplode("prefix").alias("place", "shingle")
    )
    postings = exploded.select("shingle", *posting_cols, remaining)
    hub = F.min(struct(*posting_cols, "remaining")).alias("hub")
    hubs = store(
        postings.groupBy("shingle").agg(hub, n_rows()).filter(col("n_rows") > 1)
    )
    with_hubs = join_totals(postings, hubs, "shingle", ["doc_id"])
    return with_hubs.filter(struct(*posting_cols, "remaining") != col("hub"))


def _hub_candidate_buckets(postings: DataFrame, least: Fraction) -> DataFrame:
    """Build one `bucket` per hub, with the hub as host and its candidate matches as guests."""
    max_overlap = F.least("remaining", "hub.remaining")
    size_sum = col("n_shingles") + col("hub.n_shingles")
    candidates = postings.filter(_meets_jaccard_threshold(max_overlap, size_sum, least))

    def select_members(col_prefix: str, is_host: bool) -> DataFrame:
        doc_id = col(f"{col_prefix}doc_id")
        rows = candidates.select(
            "hub.doc_id", doc_id, f"{col_prefix}n_shingles", doc_id
        )
        roles = {"is_guest": lit(not is_host), "is_host": lit(is_host)}
        return rows.toDF("bucket", "doc_id", "n_shingles", "group").withColumns(roles)

    return select_members("", is_host=False).union(select_members("hub.", is_host=True))


def _cross_group_candidate_buckets(
    postings: DataFrame, groups: DataFrame, least: Fraction, store: Store
) -> DataFrame:
    """Build one `bucket` per hub for cross-group comparison of the documents sharing its shingles.

    In any match not yet found, one document is outside the shingle's largest group. Also, the
    smaller document is *strong*: its `remaining` is high enough to match a document of the same
    size. It is therefore sufficient to use either the documents outside the largest group or the
    strong documents as hosts, whichever are fewer.
    """
    is_strong = _meets_jaccard_threshold(col("remaining"), 2 * col("n_shingles"), least)
    labelled = postings.join(groups, col("doc_id") == col("node"), "left").select(
        *("shingle", "doc_id", "n_shingles"),
        col("hub.doc_id").alias("bucket"),
        coalesce("component_id", "doc_id").alias("group"),
        is_strong.alias("strong"),
    )
    labelled = store(labelled)
    counts = labelled.groupBy("shingle", "group").agg(
        n_rows(), count_if("strong").alias("strong")
    )
    shingle_stats = counts.groupBy("shingle").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("strong").alias("n_strong"),
        (F.sum("n_rows") - F.max("n_rows")).alias("n_outside"),
        F.max(struct("n_rows", "group"))["group"].alias("largest"),
    )
    candidate_shingles = store(
        shingle_stats.filter(F.least("n_strong", "n_outside") > 0)
    )
    is_outside = col("group") != col("largest")
    is_host = when(col("n_strong") < col("n_outside"), col("strong")).otherwise(
        is_outside
    )
    members = join_totals(labelled, candidate_shingles, "shingle", ["doc_id"])
    return members.withColumns({"is_guest": lit(True), "is_host": is_host})


def _meets_jaccard_threshold(overlap, size_sum, least: Fraction):
    return overlap * least.denominator >= (size_sum - overlap) * least.numerator


def _verified(
    members: DataFrame, sets: DataFrame, size: int, least: Fraction, store: Store
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all matching guest-host pairs in each bucket.

    `size` is the shingle size in words and `least` is the minimum Jaccard similarity.
    """

    def count_slices(role: str) -> Column:
        weight = greatest(
            col("n_shingles") / SHINGLES_PER_SLICE, lit(1 / SLICE_DOCUMENTS)
        )
        return ceil(F.sum(when(col(f"is_{role}"), weight))).alias(f"{role}_slices")

    roles = (F.max(role).alias(role) for role in ("is_guest", "is_host"))
    members = store(
        members.groupBy("bucket", "doc_id", "n_shingles", "group").agg(*roles)
    )
    buckets = store(
        members.groupBy("bucket").agg(
            count_slices("guest"), count_slices("host"), n_rows()
        )
    )
    with_counts = join_totals(members, buckets, "bucket", ["doc_id"])
    tile_rows = assign_tiles(with_counts, "doc_id", col("is_guest"), col("is_host"))
    tile_rows = store(tile_rows.select("tile", "host", "doc_id", "group"))
    with_sets = join_skewed(
        tile_rows, sets, "doc_id", "inner", source=sets, spread_by=["tile"]
    )
    compare = partial(_compare_tiles, size=size, least=least)
    return store(sort_by_tile(with_sets).mapInArrow(compare, "a long, b long"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], size: int, least: Fraction
) -> Iterator[pa.RecordBatch]:
    for tile_rows in rebatch_by_key(batches, "tile"):
        groups, nodes = np.unique(tile_rows["group"].to_numpy(), return_inverse=True)
        union_find = UnionFind(len(groups))
        for guests, hosts in iter_tiles(tile_rows):
            start = min(guests[0], hosts[0])
            tile = tile_rows.slice(start, len(guests) + len(hosts))
            rows, columns = np.nonzero(
                _match_matrix(tile, guests - start, hosts - start, size, least)
            )
            union_find.link(nodes[guests[rows]], nodes[hosts[columns]])
        roots = groups[union_find.roots(np.arange(len(groups)))]
        yield pa.record_batch(
            {"a": groups[groups != roots], "b": roots[groups != roots]}
        )


def _match_matrix(
    tile: pa.Table, guests: np.ndarray, hosts: np.ndarray, size: int, least: Fraction
) -> np.ndarray:
    """Return a boolean guest-by-host match matrix, shingling only texts that pass every filter."""
    groups = tile["group"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    n_shared = sizes - tile["n_private"].to_numpy()
    size_sums = np.add.outer(sizes[guests], sizes[hosts])
    max_overlap = np.minimum.outer(n_shared[guests], n_shared[hosts])
    mask = np.not_equal.outer(groups[guests], groups[hosts])
    mask &= _meets_jaccard_threshold(max_overlap, size_sums, least)

    first_prefixes = (prefix.values.to_numpy() for prefix in tile["prefix"])
    other_prefixes = (
        [prefix.values.to_numpy() for prefix in row] for row in tile["other_prefixes"]
    )
    for prefixes in (list(first_prefixes), *zip(*other_prefixes)):
        mask &= (
            _intersection_sizes(
                [prefixes[i] for i in guests], [prefixes[i] for i in hosts]
            )
            > 0
        )

    rows, columns = mask.any(axis=1), mask.any(axis=0)
    if rows.any():
        sets = list(
            shingle_sets(
                tile["text"].take(np.append(guests[rows], hosts[columns])), size
            )
        )
        candidates = np.ix_(rows, columns)
        overlap = _intersection_sizes(sets[: rows.sum()], sets[rows.sum() :])
        mask[candidates] &= _meets_jaccard_threshold(
            overlap, size_sums[candidates], least
        )
    return mask


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the pairwise intersection sizes between the sets in `left` and `right`."""
    sets = [*left, *right]
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    in_side = np.zeros((2, codes.max() + 1), bool)
    in_side[(set_ids < len(left)).view(np.uint8), codes] = True
    in_both = in_side.all(axis=0)
    set_ids = set_ids[in_both[codes]]
    columns = (np.cumsum(in_both) - 1)[codes[in_both[codes]]]

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns := in_both.sum(), MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        indicators = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        indicators[set_ids[in_chunk], columns[in_chunk] - start] = 1
        counts += (indicators[: len(left)] @ indicators[len(left) :].T).astype(np.int64)
    return counts
