"""Suffix array and longest common prefix (LCP) array construction for a block of bytes.

The block is treated as a cyclic string, so it needs no end-of-text sentinel.
"""

import numpy as np

from casedesk.llm.arrays import concat_ranges

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_BLOCK_SIZE = 1 << POSITION_BITS

# Number of prefix bytes that fit in a sort key alongside a position.
INITIAL_DEPTH = 5


def suffix_array(text: np.ndarray, min_depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first `min_depth` bytes, using prefix doubling."""
    positions = np.arange(len(text))
    keys = np.zeros(len(text), np.int64)
    for offset in range(INITIAL_DEPTH):
        keys = keys << 8 | np.roll(text, -offset)
    ranks = np.empty(len(text), np.int64)
    depth = INITIAL_DEPTH
    while True:
        keys = np.sort(keys << POSITION_BITS | positions)
        order = keys & (MAX_BLOCK_SIZE - 1)
        if depth >= min_depth:
            return order
        keys >>= POSITION_BITS
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        keys = ranks << POSITION_BITS | np.roll(ranks, -depth)
        depth *= 2


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Uses only the Burrows-Wheeler transform. Level d holds the suffix array intervals of d-byte
    substrings and left-extends each by every byte that precedes it. An extension ending at a row
    with no LCP value sets it to d and advances to the next level. The rest are redundant and pruned.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[byte_order] = np.arange(size)
    same_byte = bwt[byte_order[1:]] == bwt[byte_order[:-1]]
    earlier_rows = byte_order[:-1][same_byte]
    later_rows = byte_order[1:][same_byte]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[later_rows], next_occurrence[earlier_rows] = (
        earlier_rows,
        later_rows,
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, stops = np.array([0]), np.array([size])
    for depth in range(max_lcp):
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        # A byte's first and last occurrences in an interval LF-map to the bounds of its extension.
        # Intervals on the same level are disjoint, so sorting aligns the starts with their stops.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(stops, widths)]
        starts = np.sort(lf_mapping[first_rows])
        stops = np.sort(lf_mapping[last_rows]) + 1
        is_unvisited = lcp[stops] == max_lcp
        starts = starts[is_unvisited]
        stops = stops[is_unvisited]
        if not len(stops):
            break
        lcp[stops] = depth
    return lcp[:size]
