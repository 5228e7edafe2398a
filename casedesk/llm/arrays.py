"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Odd multipliers: 2**64 divided by the golden ratio, and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer. Each salt gives a different bijection."""
    mixed = values + np.uint64((salt + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of `window_size` items, given hashes of `covered`-item windows."""
    while covered < window_size:
        step = min(covered, window_size - covered)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined += hashes[step:]
        combined ^= combined >> np.uint64(32)
        combined *= MIX_MULTIPLIER_1
        hashes, covered = combined, covered + step
    return hashes


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def chunk_slices(sizes: Sequence[int], max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `max_size`. Oversized items get their own slice."""
    start = total = 0
    for index, size in enumerate(sizes):
        if index > start and total + size > max_size:
            yield slice(start, index)
            start, total = index, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the integer `key`."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:]
    if pending:
        yield pending
