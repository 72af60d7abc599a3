"""Text cleaning functions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    octet_length,
    replace,
    split,
    translate,
)

from ledgermill.schemas import UNKNOWN

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Plain `trim` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so that non-ASCII letters are never case-folded to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def attribute_or_default(attribute: Column) -> Column:
    """Return the attribute's value, or 'Unknown' if it is null. Empty strings are preserved."""
    return coalesce(attribute, lit(UNKNOWN))


def lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, keeping blank lines."""
    return split(text, r"\r?\n")


def occurrences(text: Column, term: str) -> Column:
    """Count non-overlapping occurrences of the literal `term` in `text`."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(term), lit("")))
    return (removed_bytes / len(term.encode())).cast("int")
