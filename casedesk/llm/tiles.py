"""Compare bucket members in tiles of bounded size, without materializing pairs as rows.

Within a bucket, every query (*guest*) is compared with every candidate (*host*). Both sides are
split into slices, and a *tile* pairs one slice from each side. Each task compares its tiles as
matrices and emits only a spanning forest of the links it finds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from casedesk.llm.arrays import find_runs


def assign_tiles(
    members: DataFrame, id_col: str, is_guest: Column, is_host: Column
) -> DataFrame:
    """Explode `members` into one row per tile assignment, adding `tile` and `host` columns.

    Requires the columns `bucket`, `guest_slices` and `host_slices`.
    """

    def build_assignments(host: bool) -> Column:
        own_count_col, other_count_col = (
            ("host_slices", "guest_slices") if host else ("guest_slices", "host_slices")
        )
        own_slice = pmod(xxhash64(id_col), own_count_col)

        def build_tile_struct(other_slice: Column) -> Column:
            slices = (own_slice, other_slice) if host else (other_slice, own_slice)
            return struct(
                xxhash64("bucket", *slices).alias("tile"), lit(host).alias("host")
            )

        other_slices = sequence(lit(0), col(other_count_col).cast("long") - 1)
        return when(
            is_host if host else is_guest, transform(other_slices, build_tile_struct)
        )

    assignments = flatten(
        array_compact(
            array(build_assignments(host=False), build_assignments(host=True))
        )
    )
    return members.select("*", inline(assignments))


def sort_by_tile(assignments: DataFrame) -> DataFrame:
    """Repartition and sort by `tile` so that tasks read each tile's rows contiguously."""
    return assignments.repartition("tile").sortWithinPartitions("tile")


def iter_tiles(assignments: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and candidate row indices of each tile that has both."""
    is_host = assignments["host"].to_numpy()
    for start, size in zip(*find_runs(assignments["tile"].to_numpy())):
        rows = np.arange(start, start + size)
        query_rows = rows[~is_host[rows]]
        candidate_rows = rows[is_host[rows]]
        if len(query_rows) and len(candidate_rows):
            yield query_rows, candidate_rows


class UnionFind:
    """Vectorized union-find over the nodes 0 to n - 1."""

    def __init__(self, n_nodes: int) -> None:
        self._parents = np.arange(n_nodes)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing `a[i]` and `b[i]` for each i."""
        while len(a):
            a, b = self.roots(a), self.roots(b)
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(self._parents, b, a)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, which is the smallest node in its set."""
        roots = self._parents[nodes]
        while ((parents := self._parents[roots]) != roots).any():
            self._parents[nodes] = roots = parents
        return roots
