"""Per-partition bin packing: best-fit decreasing, and a lower bound that can prove optimality."""

import bisect
from collections import defaultdict

import numpy as np

NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin ID, placing items longest first in the fullest bin they fit."""
    bin_ids = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    sorted_free_spaces: list[int] = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect.bisect_left(sorted_free_spaces, length)
        if index == len(sorted_free_spaces):
            free_space, bin_id = capacity, n_bins
            n_bins += 1
        else:
            free_space = sorted_free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del sorted_free_spaces[index]
        if not bins_by_free_space[free_space - length]:
            bisect.insort(sorted_free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
        bin_ids[item] = bin_id
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins any packing requires.

    A dual-feasible function transforms lengths so that items that fit in one bin still fit, so the
    transformed total also gives a bound. Evaluates both families from Fekete and Schepers (2001).
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)

    # For each threshold up to half the capacity, drop items shorter than the threshold and round
    # items longer than capacity - threshold up to a full bin.
    dropped_length = np.cumsum(counts * sizes)[: capacity // 2]
    added_length = np.cumsum(counts[::-1] * sizes)[: capacity // 2]
    totals = [
        (counts @ sizes + np.max(added_length - dropped_length, initial=0), capacity)
    ]

    # For each k, round lengths down to multiples of 1 / (k + 1) of a bin and count each unit as
    # 1 / k of a bin. Exact multiples keep their length.
    for k in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        units, remainder = np.divmod(sizes * (k + 1), capacity)
        totals.append(
            (
                counts @ np.where(remainder == 0, sizes * k, units * capacity),
                k * capacity,
            )
        )
    return max(-(-int(total) // scaled_capacity) for total, scaled_capacity in totals)
