"""Lookup joins with size-aware broadcasting and hot key handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from casedesk.operators.skew import find_hot_keys, join_salted
from casedesk.sources.files import broadcast_threshold, stored_bytes

LOOKUP_TABLE_BYTES = 32 * 1024 * 1024


def broadcast_if_small(lookup: DataFrame, *sources: DataFrame) -> DataFrame:
    """Mark a lookup table for broadcast if its stored size allows; otherwise Spark shuffles it.

    Spark estimates a join's size by multiplying its input sizes. For a derived lookup, pass
    the tables that bound its row count as `sources`.
    """
    size_bytes = sum(stored_bytes(source) for source in sources or [lookup])
    return broadcast(lookup) if size_bytes <= LOOKUP_TABLE_BYTES else lookup


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join between two growing tables, so that neither is ever broadcast.

    Spark estimates a narrow projection of a wide table as a fraction of its compressed size, so it
    would otherwise broadcast hundreds of thousands of rows for every join.
    """
    return df.hint("merge")


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    *,
    source: DataFrame,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a skewed `df` to a lookup that grows with the data.

    The lookup is broadcast if `source`, the table it is derived from, is within the session's
    broadcast threshold. Otherwise, hot keys are salted. Pass `census` to count keys in a table
    that is cheaper to read than `df`; this affects partition balance, never the result.
    Use `join_salted` for a lookup that can outgrow its source, such as one with generated text.
    """
    if stored_bytes(source) <= broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup), key, how)
    hot_keys = find_hot_keys(df if census is None else census, key)
    return join_salted(df, lookup, key, how, hot_keys, spread_by)
