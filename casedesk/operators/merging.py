"""Merge inserts and updates into a table with one row per key.

A source with duplicate keys is rejected. The check is part of the merge's query plan, so the
source is computed once and the error is raised when the result is written.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, raise_error, struct, when

from casedesk.functions import filled
from casedesk.operators.lookups import hint_shuffle_join

DUPLICATE_KEY_ERROR = "The source of a merge holds a key more than once: "


def source_col(column: str) -> Column:
    """Reference a column of the matched source row in an update's assignments or condition."""
    return col("_source")[column]


def rows_to_insert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return source rows with new keys, aligned to the target's columns; missing ones are null."""
    target_keys = target.select(key, lit(True).alias("_present"))
    joined = _with_key_count(source, key).join(
        hint_shuffle_join(target_keys), key, "left"
    )
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in target.schema
        if field.name not in source.columns
    }
    inserts = joined.filter(_raise_on_duplicate_key(key, col("_present").isNull()))
    return inserts.withColumns(missing_cols).select(*target.columns)


def apply_updates(
    target: DataFrame,
    source: DataFrame,
    key: str,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Return the full target, with `assignments` applied where a source row matches.

    Assignments and `condition` reference pre-update target values by name and source values
    through `source_col`. Unmatched source rows are ignored.
    """
    changes = (
        _with_key_count(source, key)
        .filter(_raise_on_duplicate_key(key, lit(True)))
        .select(key, struct(*source.columns).alias("_source"))
    )
    should_update = col("_source").isNotNull()
    if condition is not None:
        should_update &= condition
    updated_cols = {
        name: when(should_update, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return (
        target.join(hint_shuffle_join(changes), key, "left")
        .withColumns(updated_cols)
        .select(*target.columns)
    )


def _with_key_count(source: DataFrame, key: str) -> DataFrame:
    return source.withColumn("_key_count", count("*").over(Window.partitionBy(key)))


def _raise_on_duplicate_key(key: str, predicate: Column) -> Column:
    error = raise_error(filled(DUPLICATE_KEY_ERROR + "{key}", key=key))
    return when(col("_key_count") > 1, error).otherwise(predicate)
