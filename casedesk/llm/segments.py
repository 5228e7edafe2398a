"""Helpers for co-locating identical text windows without shuffling one row per window.

Each window's *anchor* is derived from its content, so identical windows have the same anchor
regardless of position. Adjacent windows usually share an anchor. A *segment* is a run of such
windows, described by its text key, `start`, `n_windows`, `anchor` and a content `digest`.
Segments with the same anchor and digest are copies of one *variant*.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct, xxhash64

from casedesk.llm.frames import nest_rows

# The hash distinguishes different texts that share a doc_id.
TEXT_KEY = ["text_id", "text_hash"]
POSITION_KEY = [*TEXT_KEY, "start"]
VARIANT_KEY = ["anchor", "digest"]

SEGMENT_SCHEMA = (
    "text_id long, text_hash long, start int, n_windows int, anchor long, digest long"
)


def with_text_key(docs: DataFrame) -> DataFrame:
    """Nest each document in a `row` struct and add the `TEXT_KEY` columns."""
    return nest_rows(
        docs, text_id=col("doc_id").cast("long"), text_hash=xxhash64("text")
    )


def with_positions(
    texts: DataFrame, positions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `places`, a sorted array of each text's distinct `positions` rows minus the join key."""
    fields = [name for name in positions.columns if name not in TEXT_KEY]
    sorted_positions = sort_array(collect_set(struct(*fields))).alias("places")
    return texts.join(positions.groupBy(*TEXT_KEY).agg(sorted_positions), TEXT_KEY, how)


def covered_spans(positions: pa.ListArray, window: int) -> Iterator[list[list[int]]]:
    """Yield the merged [start, stop) ranges covered by each text's sorted runs of windows."""
    flat_positions = positions.flatten()
    starts = flat_positions.field("start").to_numpy().tolist()
    counts = flat_positions.field("n_windows").to_numpy().tolist()
    offset = 0
    for size in positions.value_lengths().fill_null(0).to_pylist():
        spans: list[list[int]] = []
        for start, count in zip(
            starts[offset : offset + size], counts[offset : offset + size]
        ):
            stop = start + count + window - 1
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], stop)
            else:
                spans.append([start, stop])
        offset += size
        yield spans


def gaps(spans: list[list[int]], length: int) -> list[slice]:
    """Return the slices before, between and after `spans`. The first and last may be empty."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return [slice(start, stop) for start, stop in zip(bounds[0::2], bounds[1::2])]
