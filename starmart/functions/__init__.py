"""Column functions: text cleaning, strict date parsing, packed lists, numbers."""

from starmart.functions.dates import calendar_day, strict_datetime, tip_day
from starmart.functions.lists import (
    explode_categories,
    explode_tokens,
    split_categories,
    split_tokens,
    token_count,
)
from starmart.functions.numbers import read_int32, to_int32
from starmart.functions.text import (
    flatten_newlines,
    letter_terms,
    normalize_city,
    replace_commas,
    word_count,
)

__all__ = [
    "calendar_day", "strict_datetime", "tip_day",
    "explode_categories", "explode_tokens", "split_categories", "split_tokens", "token_count",
    "read_int32", "to_int32",
    "flatten_newlines", "letter_terms", "normalize_city", "replace_commas", "word_count",
]
