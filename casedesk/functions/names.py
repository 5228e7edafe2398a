"""Normalize manually entered names and customer codes into join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lpad,
    ltrim,
    nullif,
    translate,
    trim,
    upper,
    when,
)

from casedesk.functions import ColumnOrName

# Placeholder the source systems use for a missing name or text value.
NOT_INFORMED = "NAO INFORMADO"

# Portuguese accented capitals and their ASCII equivalents; Ñ and Ü are left unchanged.
ACCENTED = "ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ"
UNACCENTED = "AAAAEEEIIIOOOOUUUC"

# Number of digits in a customer code; anything after them is a card suffix.
CODE_LENGTH = 9


def upper_trim(name: ColumnOrName) -> Column:
    """Trim and uppercase a name, preserving accents."""
    return upper(trim(name))


def fold(name: ColumnOrName) -> Column:
    """Trim and uppercase a name, and strip Portuguese accents."""
    return translate(upper_trim(name), ACCENTED, UNACCENTED)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def customer_key(code: ColumnOrName) -> Column:
    """Strip leading zeros from a code, returning '0' (the anonymous customer) if it ends up empty."""
    digits = ltrim(code, lit("0"))
    return when(digits == "", "0").otherwise(digits)


def known_customer_key(code: ColumnOrName) -> Column:
    """Return the customer key, or null for the anonymous customer."""
    return nullif(ltrim(code, lit("0")), lit(""))


def account_key(code: ColumnOrName) -> Column:
    """Pad or truncate the customer key to the nine characters shared by an account's cards."""
    return lpad(ltrim(code, lit("0")), CODE_LENGTH, "0")
