"""Multiprobe cross-polytope LSH for cosine similarity (based on Andoni et al., 2015).

Each hash function rotates a vector with three rounds of random sign flips and a fast Hadamard
transform, then selects the nearest signed axis. A table's bucket key combines several hashes.
Each vector has one primary bucket and also probes the next closest buckets.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from casedesk.llm.arrays import mix64

ROTATION_ROUNDS = 3

# Shorter vectors are padded, as lower dimensions have too few rotations for independent tables.
MIN_DIMENSIONS = 64

# Minimum number of buckets per vector in each table, to keep random collisions rare.
BUCKETS_PER_VECTOR = 16

CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytopeTables:
    """Parameters of the LSH tables. All randomness is derived from `seed`."""

    dimensions: int
    n_hashes: int
    n_tables: int
    n_probes: int
    seed: int

    @classmethod
    def planned(
        cls,
        n_vectors: int,
        input_dim: int,
        threshold: float,
        recall: float,
        n_probes: int,
        seed: int,
    ) -> "CrossPolytopeTables":
        """Choose enough hashes for sparse buckets and enough tables for `recall` at `threshold`."""
        dimensions = max(MIN_DIMENSIONS, 1 << (input_dim - 1).bit_length())
        n_hashes = math.ceil(
            math.log(max(n_vectors, 1) * BUCKETS_PER_VECTOR, 2 * dimensions)
        )
        single_table = cls(dimensions, n_hashes, 1, n_probes, seed)
        miss_rate = np.clip(1 - single_table._hit_rate(threshold), 1e-3, 1 - 1e-3)
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def probes(self, unit_vectors: np.ndarray, table_id: int) -> np.ndarray:
        """Return the buckets each unit vector probes in one table, primary bucket first."""
        costs = np.zeros((len(unit_vectors), 1), np.float32)
        buckets = np.full((len(unit_vectors), 1), table_id, np.uint64)
        for hash_id in range(self.n_hashes):
            rotated = self._rotated(
                unit_vectors, np.random.default_rng([self.seed, table_id, hash_id])
            )
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[
                :, : self.n_probes
            ]
            projections = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (projections < 0)).astype(np.uint64)
            vertex_costs = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            buckets = (mix64(buckets)[:, :, None] + vertices[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            costs, buckets = (
                np.take_along_axis(x, best_probes, axis=1) for x in (costs, buckets)
            )
        return mix64(buckets)

    def _rotated(
        self, unit_vectors: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        # Using only sums and differences keeps a vector's result bit-identical across batches.
        columns = np.ascontiguousarray(unit_vectors.T, np.float32)
        for signs in rng.choice(
            np.float32([-1, 1]), (ROTATION_ROUNDS, self.dimensions, 1)
        ):
            columns = hadamard(columns * signs)
        return np.ascontiguousarray(columns.T)

    def _hit_rate(self, cosine: float) -> float:
        rng = np.random.default_rng(self.seed)
        queries, orthogonal = rng.normal(size=(2, CALIBRATION_PAIRS, self.dimensions))
        queries = normalize_rows(queries)
        orthogonal = normalize_rows(
            orthogonal - queries * np.sum(queries * orthogonal, axis=1, keepdims=True)
        )
        neighbors = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        return float(
            (self.probes(queries, 0) == self.probes(neighbors, 0)[:, :1])
            .any(axis=1)
            .mean()
        )


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to columns of power-of-two length."""
    for _ in range(len(columns).bit_length() - 1):
        columns = np.concatenate(
            [columns[0::2] + columns[1::2], columns[0::2] - columns[1::2]]
        )
    return columns


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
