"""Text expressions: term codes, case-insensitive text comparison, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a two-digit year from 10 to 29, the letter S and a semester 1 or 2,
# e.g. 24S1.  Trailing spaces are ignored (the column was fixed-width text).
# ``\z`` anchors at the very end: ``$`` would let a trailing newline through.
TERM_PATTERN = r"^[12][0-9][Ss][12]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_term(term: Column | str) -> Column:
    """True when ``term`` is a valid term code; NULL for a NULL term."""
    return F.rtrim(_col(term)).rlike(TERM_PATTERN)


def normalize_term(term: Column | str) -> Column:
    """Term in canonical form: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(term)))


def fold_text(c: Column | str) -> Column:
    """Comparison key for names and codes stored as case-insensitive text.

    Case and trailing spaces are ignored, accents and leading spaces matter.
    Comparing ``fold_text(a) == fold_text(b)`` keeps the comparison a plain
    string equality, so it stays hashable for joins and aggregations.
    """
    return F.lower(F.rtrim(_col(c)))


def concat_text(*parts: Column | str) -> Column:
    """String concatenation that is NULL when any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name, exactly as stored; NULL if either is NULL."""
    return concat_text(first, F.lit(" "), last)


def key_text(*parts: Column | str) -> Column:
    """Render key parts as text joined by ``|``; a NULL part becomes empty."""
    return F.concat_ws("|", *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])
