"""Text-cell expressions: stripping, missing-value tokens, dates and casing.

Upload cells are free text typed by people, so every parser below first
strips surrounding white space (tabs and other Unicode spaces included) and
treats a small vocabulary of placeholder words as a missing value.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a cell: ASCII white space, the
# Unicode space separators and the line and paragraph separators.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder words that mean "no value" in an upload cell (compared in
# lower case after stripping); an empty cell is missing as well.
MISSING_TOKENS = ("na", "n/a", "nan", "null", "-")

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _starts_visible(c: Column) -> Column:
    """True when the first character is ASCII and neither white space nor a control character."""
    return (c >= F.lit("!")) & (c < F.lit("\x7f"))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included.

    Most cells begin and end with a visible ASCII character, which two cheap
    comparisons tell; only the others are trimmed.
    """
    bare = _starts_visible(c) & _starts_visible(F.right(c, F.lit(1)))
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def is_missing_token(stripped: Column, tokens=MISSING_TOKENS) -> Column:
    """True when an already stripped cell is null, empty or a placeholder word.

    The cell is looked up among all spellings of the words, as turning every
    cell of a line into lower case takes longer than reading its numbers.
    """
    spellings = {"".join(letters) for token in tokens for letters in product(*zip(token.lower(), token.upper()))}
    return stripped.isNull() | stripped.isin("", *sorted(spellings))


def blank_to_null(c: Column, tokens=MISSING_TOKENS) -> Column:
    """Stripped text, or null when the cell is missing."""
    s = strip_ws(c)
    return F.when(~is_missing_token(s, tokens), s)


def first_upper_rest_lower(c: Column) -> Column:
    """'eWE' -> 'Ewe': first character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def parse_date(stripped: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else null."""
    return F.when(stripped.rlike(ISO_DATE_PATTERN), stripped).try_cast("date")
