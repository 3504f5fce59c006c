"""Matching against SQL LIKE-style patterns stored in a column.

Patterns are case-sensitive and must match the entire value: ``%`` matches zero or more characters, ``_``
matches one, and a backslash escapes the next character (a lone trailing backslash is ignored).
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_like, regexp_replace

SPECIAL_CHARACTER = r"[%_\\]"


def is_literal_pattern(pattern: Column) -> Column:
    """Return true if the pattern has no wildcards or escapes, and so matches only its own text."""
    return ~(pattern.contains("%") | pattern.contains("_") | pattern.contains("\\"))


def to_regex(pattern: Column) -> Column:
    """Convert the pattern to a regular expression.

    ``LIKE`` is unsafe for arbitrary titles: it fails on patterns such as ``AC\\DC``, and many ``%``
    wildcards cause catastrophic backtracking. Here each ``%`` opens an atomic group, which matches
    the first occurrence of the following text and never backtracks.
    """
    escaped = regexp_replace(pattern, r"(?s)\\(.?)|([^%_])", r"\\Q$1$2\\E")
    underscores_replaced = regexp_replace(escaped, r"_(?!\\E)", ".")
    regex_body = regexp_replace(underscores_replaced, r"%(?!\\E)", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>"), regex_body, lit(r"\z)"))


def matches_pattern(value: Column, pattern: Column) -> Column:
    """Return whether the pattern matches the entire value, or null if either is null."""
    return regexp_like(value, to_regex(pattern))
