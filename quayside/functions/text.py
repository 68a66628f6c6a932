"""Normalize free text into match keys and tokens."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    sort_array,
    split,
    unhex,
    when,
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_SEPARATORS = r"[^\p{L}\p{N}]+"
_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only U+0020."""
    return regexp_replace(text, _SURROUNDING_WHITESPACE, "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def has_words(text: Column) -> Column:
    """Return whether the text contains a letter or digit."""
    return text.rlike(_LETTER_OR_DIGIT)


def match_key(text: Column) -> Column:
    """Return the lowercased letters and digits, or null if there are none. Preserves accents."""
    return when(has_words(text), lower(regexp_replace(text, _SEPARATORS, "")))


def product_key(brand: Column, title: Column) -> Column:
    """Build a match key from brand and title. A brand alone is not a product and yields null."""
    return when(has_words(title), match_key(concat_ws("", brand, title)))


def tokens(*texts: Column | str) -> Column:
    """Split the texts into distinct lowercase alphanumeric tokens, sorted by code point."""
    normalized = lower(regexp_replace(concat_ws(" ", *texts), _SEPARATORS, " "))
    return sort_array(array_distinct(array_remove(split(normalized, " "), "")))


def token_set(*texts: Column | str) -> Column:
    """Join the tokens with spaces into a key that ignores word order, case and punctuation."""
    return array_join(tokens(*texts), " ")


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of the full text."""
    return unhex(sha2(text, 256))
