"""Blank string handling and text normalization for name matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim, when


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def blank_to_null(text: Column) -> Column:
    """Replace blank text with null. Other values are returned unchanged, without trimming."""
    return when(text.rlike(r"\S"), text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trim_and_lower(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return ascii_lower(trim(text))
