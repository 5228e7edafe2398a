"""Cleaning and parsing of free-text fields."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    trim,
    when,
)

from casedesk.functions import ColumnOrName, as_column
from casedesk.functions.names import NOT_INFORMED

# Letters allowed in words: A-Z, a-z and À-ÿ. Java matches characters listed in a regex character
# class with one table lookup, which is several times faster than testing a few ranges.
LETTERS = string.ascii_letters + "".join(map(chr, range(ord("À"), ord("ÿ") + 1)))

# Acronyms that stay uppercase in labels.
ACRONYMS = ("NIP", "GIH")

# The note editor's markup tokens and their replacements. Tokens overlap, so order matters.
EDITOR_TOKENS = (
    ("<P>", ""),
    ("<BR>", ""),
    ("</P>", " "),
    ("<P>", " "),
    ("&GT;", ""),
    ("&NBSP;", ""),
    ("</U>;", ""),
    ("</U>", ""),
    ("<U>", ""),
    (">", ""),
    ("<B", ""),
    ("</B", ""),
    ("<!STARTFRAGMENT", ""),
    ("<!ENDFRAGMENT", ""),
)

DIGEST_LENGTH = 64


def strip_tags(text: ColumnOrName) -> Column:
    """Replace each tag and the first unclosed '<' with a space. Null becomes an empty string."""
    # An unclosed '<' captures the rest of the text, which the replacement restores. Otherwise
    # matching would restart at each later '<' and take quadratic time.
    return regexp_replace(coalesce(text, lit("")), "<(?:[^>]*+>|([^>]*+))", " $1")


def plain_words(text: ColumnOrName) -> Column:
    """Strip tags, punctuation and symbols, and collapse whitespace. Null becomes an empty string."""
    symbol_pattern = f"[^{LETTERS}{string.digits}{string.whitespace}]++"
    words = regexp_replace(strip_tags(text), symbol_pattern, " ")
    return regexp_replace(trim(words), r"\s{2,}|[\t-\r]", " ")


def plain_note(note: ColumnOrName) -> Column:
    """Strip editor markup from a closing note; null if no note was provided."""
    text = note = as_column(note)
    for token, replacement in EDITOR_TOKENS:
        text = replace(text, lit(token), lit(replacement))
    has_markup = note.contains("<") | note.contains(">") | note.contains("&")
    return when(has_markup, text).when(note != NOT_INFORMED, note)


def title_label(text: ColumnOrName) -> Column:
    """Convert a reason or process name to title case, keeping known acronyms uppercase."""
    label = initcap(trim(text))
    for acronym in ACRONYMS:
        # initcap only capitalizes the start of a word, so only the trailing boundary needs a check.
        label = regexp_replace(label, acronym.title() + r"(?![\p{L}\p{Nd}_])", acronym)
    return label


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount such as '1.234,56', returning 0 if empty and null if malformed."""
    number = replace(text, lit("."), lit(""))
    value = replace(number, lit(","), lit(".")).try_cast("double")
    return when(as_column(text) == "", 0.0).when(
        number.rlike(r"\A-?[0-9]+(,[0-9]+)?\z"), value
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return a compact comparison key: the text itself if short, otherwise its SHA-256 hash."""
    text = as_column(text)
    return when(octet_length(text) < DIGEST_LENGTH, text).otherwise(sha2(text, 256))
