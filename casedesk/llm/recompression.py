"""Recompression (after Jeż, 2016) of word sequences, used to select an anchor per window.

Each round replaces every run of one symbol, and every left symbol followed by a right symbol, with
a new symbol. Symbol IDs and left/right assignments are content hashes, so they are consistent
across tasks without a shared dictionary and all rounds run within one Spark stage.

Identical passages produce identical symbols, except near their ends. Each boundary tracks the
range of words that determined whether it was retained. A symbol is *interior* to a window that
contains this range for both of its boundaries, so it has the same offset in every copy of that
window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from casedesk.llm.arrays import mix64

# An anchor stores its priority in the high bits and a truncated symbol hash in the rest.
PRIORITY_SHIFT = np.uint64(56)

# Symbols of this many words are rare enough that a shared one is worth verifying.
ANCHOR_LENGTH_CAP = 7

# Later rounds produce few symbols that fit inside a window of a few dozen words.
ROUNDS = 8

# Long texts are recompressed in chunks of this many windows.
CHUNK_WINDOWS = 1 << 16


class Symbols(NamedTuple):
    """Symbol hashes, start offsets, lengths and the word ranges [low, high) they depend on."""

    names: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def recompress(words: np.ndarray, rounds: int = ROUNDS) -> Iterator[Symbols]:
    """Yield the input words as symbols, then the new symbols created in each round."""
    hashes = words
    bounds = lows = highs = np.arange(len(words) + 1, dtype=np.int32)
    yield Symbols(hashes, bounds[:-1], np.diff(bounds), lows[:-1], highs[1:])
    for level in range(rounds if len(words) else 0):
        is_left = (hashes >> np.uint64(level) & np.uint64(1)).astype(bool)
        merge_mask = (hashes[:-1] == hashes[1:]) | (is_left[:-1] & ~is_left[1:])
        retained = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
        new = np.flatnonzero(np.diff(retained) > 1)
        # A new symbol is a run of a left symbol and a run of a right one, so a sum identifies it.
        hashes = np.add.reduceat(hashes, retained[:-1])
        hashes[new] = mix64(hashes[new], level)
        bounds = bounds[retained]
        lows = lows.take(retained - 1, mode="clip")
        highs = highs.take(retained + 1, mode="clip")
        # The outer boundaries depend on where the input ends, so they are never window-interior.
        lows[0], highs[-1] = -1, len(words) + 1
        yield Symbols(
            hashes[new],
            bounds[new],
            bounds[new + 1] - bounds[new],
            lows[new],
            highs[new + 1],
        )


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Return the highest-priority interior symbol of each window, falling back to a single word.

    Longer symbols rank higher, up to `ANCHOR_LENGTH_CAP`. Ties go to symbols that depend on fewer
    words, since more windows can share them.
    """
    starts = range(0, len(words) - window + 1, CHUNK_WINDOWS)
    chunks = (words[start : start + CHUNK_WINDOWS + window - 1] for start in starts)
    return np.concatenate(
        [words[:0], *(_chunk_anchors(chunk, window) for chunk in chunks)]
    )


def _chunk_anchors(words: np.ndarray, window: int) -> np.ndarray:
    n_windows = len(words) - window + 1
    # Entry (k, i) holds the best candidate anchor for the 2**k windows starting at position i.
    sparse_table = np.zeros((window.bit_length(), n_windows), np.uint64)
    floor_log2 = np.array(
        [0, *(count.bit_length() - 1 for count in range(1, window + 1))]
    )
    for symbols in recompress(words):
        first_windows = np.maximum(symbols.highs - window, 0)
        counts = np.minimum(symbols.lows + 1, n_windows) - first_windows
        interior = np.flatnonzero(counts > 0)
        slack = (window - symbols.highs + symbols.lows) * 32 // window
        priority = (np.minimum(symbols.lengths, ANCHOR_LENGTH_CAP) * 32 + slack)[
            interior
        ].astype(np.uint64)
        anchors = priority << PRIORITY_SHIFT | symbols.names[interior] >> (
            np.uint64(64) - PRIORITY_SHIFT
        )
        levels = floor_log2[counts[interior]]
        flat_indices = levels * n_windows + first_windows[interior]
        np.maximum.at(sparse_table.reshape(-1), flat_indices, anchors)
        np.maximum.at(
            sparse_table.reshape(-1),
            flat_indices + counts[interior] - (1 << levels),
            anchors,
        )
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (level - 1)
        lower_level = sparse_table[level - 1]
        np.maximum(lower_level, sparse_table[level], out=lower_level)
        np.maximum(
            lower_level[half:], sparse_table[level, :-half], out=lower_level[half:]
        )
    return sparse_table[0]
