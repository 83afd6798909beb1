"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: the Unicode White_Space
# characters plus the four ASCII separators \x1c-\x1f.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (plain trim removes only spaces).

    A character-set trim, so no regular expression runs per row.
    """
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def empty_to_null(c: Column | str) -> Column:
    """Exactly empty text becomes NULL; white space alone is kept as a value."""
    return F.nullif(col_of(c), F.lit(""))


def first_line(c: Column | str) -> Column:
    """The text before the first newline character."""
    return F.substring_index(col_of(c), "\n", 1)
