"""Bin-pack document pieces, without splitting them, to minimize the number of training sequences.

Pieces are hashed into partitions of bounded size, and each partition is packed with the best-fit
decreasing heuristic. A partition is provably optimal if its bin count equals the lower bound.
Partitions with an optimality gap are combined into small random groups, and the pieces in each
group's partially filled bins are repacked together.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from casedesk.llm.arrays import find_runs
from casedesk.llm.bins import best_fit_decreasing, bin_count_lower_bound
from casedesk.llm.frames import nest_rows, unnest_rows
from casedesk.sources.scratch import materialize, workspace

LAYOUT_SCHEMA = "item long, length long, part long, bin long, offset long, gap long"

# Average number of partitions repacked together.
REPACK_GROUP_SIZE = 4


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 20_000,
    max_rounds: int = 3,
) -> DataFrame:
    """Assign each row of `length` tokens to a sequence of at most `capacity` tokens.

    Returns every input row, including duplicates, with `sequence_id`, `offset` (contiguous from 0)
    and `gap`, replacing existing columns with those names. `gap` is the number of sequences by
    which the row's partition exceeds its lower bound; 0 proves the partition optimal. Runs up to
    `max_rounds` repacking rounds, which never increase the sequence count. A row whose length is
    null or outside [1, `capacity`] gets nulls. Rows are partitioned by position, so the layout
    depends on the input order.
    """
    length = col("length").cast("long")
    rows = nest_rows(pieces, item=monotonically_increasing_id(), length=length)
    rows = materialize(rows, "pieces")
    items = rows.select("item", "length").filter(length.between(1, capacity))
    n_parts = max(1, math.ceil(items.count() / pieces_per_partition))
    grouped = items.withColumn("part", pmod(xxhash64("item"), lit(n_parts))).groupBy(
        "part"
    )

    with workspace(pieces.sparkSession, "packing") as store:
        layout = store(
            grouped.applyInArrow(
                lambda part: _pack_partition(part, capacity), LAYOUT_SCHEMA
            )
        )
        for round_number in range(max_rounds):
            candidates = layout.filter(col("gap") > 0)
            n_candidate_parts = candidates.select("part").distinct().count()
            if n_candidate_parts < 2:
                break
            n_groups = math.ceil(n_candidate_parts / REPACK_GROUP_SIZE)
            group_key = pmod(xxhash64("part", lit(round_number)), lit(n_groups))
            repacked = candidates.groupBy(group_key).applyInArrow(
                lambda group: _repack_partitions(group, capacity), LAYOUT_SCHEMA
            )
            layout = store(layout.filter(col("gap") == 0).union(repacked))
        layout = materialize(layout.drop("length"), "layout")

    return unnest_rows(
        rows.join(layout, "item", "left"),
        sequence_id=col("bin") * n_parts + col("part"),
        offset=col("offset"),
        gap=col("gap"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, and its pieces' `doc_ids` and `lengths` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    grouped = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    sequences = grouped.agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _pack_partition(part: pa.Table, capacity: int) -> pa.Table:
    part = part.sort_by("item")
    bins = best_fit_decreasing(part["length"].to_numpy(), capacity)
    return _layout_with_optimality_gap(part, part["part"][0].as_py(), bins, capacity)


def _repack_partitions(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([(name, "ascending") for name in ("part", "bin", "item")])
    lengths = group["length"].to_numpy()
    parts = group["part"].to_numpy()
    _, sizes = find_runs(parts, group["bin"].to_numpy())
    bins = np.repeat(np.arange(len(sizes)), sizes)

    is_underfilled = np.bincount(bins, lengths) < capacity
    repack_mask = is_underfilled[bins]
    new_bins = best_fit_decreasing(lengths[repack_mask], capacity)
    if new_bins.max() < is_underfilled.sum():
        bins[repack_mask] = np.flatnonzero(is_underfilled)[new_bins]

    # Reassign bins in descending order of load to concentrate unused capacity in few partitions.
    loads = np.bincount(bins, lengths)
    bins_by_load = np.argsort(-loads, kind="stable")[: np.count_nonzero(loads)]
    part_ids = np.unique(parts)
    part_masks = [
        np.isin(bins, chunk) for chunk in np.array_split(bins_by_load, len(part_ids))
    ]
    return pa.concat_tables(
        _layout_with_optimality_gap(group.filter(mask), part_id, bins[mask], capacity)
        for part_id, mask in zip(part_ids.tolist(), part_masks)
    )


def _layout_with_optimality_gap(
    items: pa.Table, part_id: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Build a partition's layout, with bins renumbered from 0 and its gap to the lower bound."""
    order = np.argsort(bins, kind="stable")
    lengths = items["length"].to_numpy()[order]
    starts, sizes = find_runs(bins[order])
    offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "item": items["item"].take(order),
            "length": lengths,
            "part": np.full(len(order), part_id),
            "bin": np.repeat(np.arange(len(sizes)), sizes),
            "offset": offsets - np.repeat(offsets[starts], sizes),
            "gap": np.full(
                len(order), len(sizes) - bin_count_lower_bound(lengths, capacity)
            ),
        }
    )
