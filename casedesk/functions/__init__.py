"""Column expressions for names, times, text, amounts and deadlines. All run in the JVM."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def filled(template: str, **overrides: ColumnOrName) -> Column:
    """Render a template as a string column; null if any substituted value is null.

    Each `{name}` placeholder resolves to the column of that name unless it is in `overrides`.
    """
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if name:
            parts.append(as_column(overrides.get(name, name)).cast("string"))
    return concat(*parts)
