"""Number conversions that give NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def read_int32(text: Column) -> Column:
    """Text trimmed of spaces and read as a signed 32-bit integer, else NULL.

    Only optional sign plus digits is accepted: '1.5', 'n/a' and '' give NULL,
    and so does a value outside the 32-bit range.
    """
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def to_int32(value: Column) -> Column:
    """A number as a 32-bit integer, NULL when NULL or out of range."""
    return value.try_cast("int")
