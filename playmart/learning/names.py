"""Normalization and fuzzy matching of titles and artist names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    sequence,
    split,
    transform,
    translate,
    trim,
    when,
)

# Maps Latin, Greek and Cyrillic letters to their lowercase, unaccented forms.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in filter(str.isalpha, map(chr, range(0x530)))
    if (plain := unicodedata.normalize("NFD", letter.lower())[0]) != letter
}

_ARTIST_AFFIX_PATTERN = r"(?is)\Athe\s|\s[(\[]?(?:feat\.?|ft\.?|featuring|with)\s.*"
_VERSION_SUFFIX_PATTERN = r"(?s)\s(?:[(\[]|-\s).*"


def normalize_words(text: Column) -> Column:
    """Normalize text to lowercase, unaccented words separated by single spaces."""
    normalized = translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return trim(
        regexp_replace(
            regexp_replace(normalized, r"[\p{M}'’]", ""), r"[^\p{L}\p{N}]+", " "
        )
    )


def lead_artist(name: Column) -> Column:
    """Normalize an artist name, removing a leading "The" and any featured artist credit such as "feat. Somebody"."""
    return normalize_words(regexp_replace(trim(name), _ARTIST_AFFIX_PATTERN, ""))


def main_title(title: Column) -> Column:
    """The plain words of a title, without a note such as "(Album Version)"."""
    return normalize_words(regexp_replace(trim(title), _VERSION_SUFFIX_PATTERN, ""))


def edit_similarity(left: Column, right: Column) -> Column:
    """Return the normalized Levenshtein similarity, from 0 (every character needs an edit) to 1 (identical)."""
    distance = when(left == right, 0).otherwise(levenshtein(left, right))
    return 1 - distance / greatest(length(left), length(right), lit(1))


def word_overlap(left: Column, right: Column) -> Column:
    """Return the overlap coefficient: the number of shared distinct words over the size of the smaller word set."""
    left_set, right_set = (array_distinct(split(text, " ")) for text in (left, right))
    return array_size(array_intersect(left_set, right_set)) / least(
        array_size(left_set), array_size(right_set)
    )


def single_deletion_variants(word: Column) -> Column:
    """Return the word and all its single-character deletions. Words that are one edit apart share a variant."""
    positions = sequence(lit(1), length(word) + 1)
    return transform(positions, lambda pos: overlay(word, lit(""), pos, 1))
