"""Text cleaning expressions that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() accepts: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space, the Unicode space
# separators, line and paragraph separators.  A byte-order mark is not among them.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

# Line texts that stand for a missing value rather than a band name (compared
# case-insensitively after stripping).
NULL_LIKE_VALUES = ("none", "na", "n/a", "null", "nan", "-")


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode whitespace at both ends, as Python's ``str.strip()`` does.

    Spark's ``trim`` removes only spaces, so a regular expression is used instead.
    """
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def has_text(col: Column | str) -> Column:
    """True when :func:`strip_ws` leaves something; it ends at the first other character, so it costs far less than stripping."""
    return F.rlike(col if isinstance(col, Column) else F.col(col), F.lit(f"[^{WHITESPACE_CLASS[1:]}"))


def file_name_of(path: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.regexp_extract(path, "([^/]*)$", 1)
