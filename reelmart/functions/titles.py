"""Parsing, lookup keys and tokenization for raw titles such as `Name (1987)`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    try_divide,
    when,
)

from reelmart.functions.numbers import extract_integer

# The lookup key format must match existing cache files: `Name||1987` or `Name||None`.
KEY_SEPARATOR = "||"
NO_YEAR = "None"

# `(?U)` makes `\s` match Unicode whitespace, and `\z` does not match before a trailing newline.
_YEAR_SUFFIX_PATTERN = r"(?U)\s\(([0-9]{4})\)\z"
_TITLE_STRIP_PATTERN = r"(?U)^\s+(?:\([0-9]{4}\)\z)?|(?<!\s)\s+\([0-9]{4}\)\z"
_LOOKUP_KEY_PATTERN = rf"(?s)^(.*)\Q{KEY_SEPARATOR}\E({NO_YEAR}|[0-9]+)\z"


def extract_title_year(raw_title: Column) -> Column:
    """Extract the trailing parenthesized year from a raw title; null if absent."""
    return extract_integer(raw_title, _YEAR_SUFFIX_PATTERN)


def strip_title_year(raw_title: Column) -> Column:
    """Strip the year suffix and surrounding whitespace from a raw title. Titles without a year are unchanged."""
    return when(
        raw_title.rlike(_YEAR_SUFFIX_PATTERN),
        regexp_replace(raw_title, _TITLE_STRIP_PATTERN, ""),
    ).otherwise(raw_title)


def lookup_key(title: Column, year: Column) -> Column:
    """Build the cache key for a title and year; null if the title is null."""
    return concat(
        title, lit(KEY_SEPARATOR), coalesce(year.cast("string"), lit(NO_YEAR))
    )


def extract_key_year(key: Column) -> Column:
    """Extract the year from a lookup key; null if absent."""
    return extract_integer(key, _LOOKUP_KEY_PATTERN, group=2)


def extract_key_title(key: Column) -> Column:
    """Extract the title from a lookup key; null if the key is malformed."""
    is_valid_key = (
        key.endswith(KEY_SEPARATOR + NO_YEAR) | extract_key_year(key).isNotNull()
    )
    return when(is_valid_key, regexp_extract(key, _LOOKUP_KEY_PATTERN, 1))


def search_words(title: Column) -> Column:
    """Split a title on whitespace into sorted, distinct, lowercase tokens. Punctuation is preserved."""
    return sort_array(
        array_distinct(regexp_extract_all(lower(title), lit(r"(?U)\S+"), 0))
    )


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving order."""
    normalized = regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")
    return regexp_extract_all(lower(normalized), lit("[^ ]+"), 0)


def trigrams(title: Column) -> Column:
    """Return the sorted, distinct character trigrams of a title's words, each word padded with a space per side."""
    # Join words with two spaces so that a trigram centered on a non-space character never spans two words.
    padded = concat(lit(" "), array_join(extract_words(title), "  "), lit(" "))
    return sort_array(
        array_distinct(regexp_extract_all(padded, lit("(?=(.[^ ].))."), 1))
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets; null if both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    return try_divide(
        intersection_size, array_size(left) + array_size(right) - intersection_size
    )
