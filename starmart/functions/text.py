"""String functions, all JVM built-ins so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a normalised city may keep: ASCII letters, these accented letters
# (the only upper-case accented one being Î), apostrophe and hyphen. Everything
# else becomes a space. The filter runs before lower-casing, so upper-case
# accented letters such as É are replaced.
CITY_ALPHABET = "a-zA-ZéèàôûâîÎœ'\\-"


def normalize_city(city: Column, alphabet: str = CITY_ALPHABET) -> Column:
    """Clean a free-text city.

    In order: cut from the first comma; replace each character outside
    ``alphabet`` by a space; collapse white-space runs; lower-case; capitalise the
    first letter of each space-separated word; trim. NULL stays NULL and a city of
    only digits becomes the empty string.
    """
    cut = F.regexp_replace(city, r"(?s),.*", "")
    kept = F.regexp_replace(cut, f"[^{alphabet}]", " ")
    collapsed = F.regexp_replace(kept, r"\s+", " ")
    return F.trim(F.initcap(F.lower(collapsed)))


def flatten_newlines(text: Column) -> Column:
    """Replace each run of carriage returns and line feeds by one space."""
    return F.regexp_replace(text, r"[\r\n]+", " ")


def replace_commas(text: Column) -> Column:
    """Replace every comma by a semicolon."""
    return F.translate(text, ",", ";")


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for blank text.

    White space is space, tab, line feed, vertical tab, form feed and carriage
    return.
    """
    return F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+"))


def letter_terms(text: Column, min_length: int = 3) -> Column:
    """Array of lower-cased maximal runs of Unicode letters, at least ``min_length`` long."""
    # Lower-casing can add marks that aren't letters, so it comes after the split.
    pieces = F.transform(F.split(text, r"[^\p{L}]+"), F.lower)
    return F.filter(pieces, lambda t: F.length(t) >= min_length)
