"""Packed lists: check-in timestamps and business categories stored in one string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_SEPARATOR = r",\s*"      # check-in lists: a comma plus the white space after it
CATEGORY_SEPARATOR = ", "      # category lists: exactly a comma and one space


def split_tokens(packed: Column) -> Column:
    """Check-in tokens; NULL gives NULL, the empty string gives one empty token."""
    return F.split(packed, TOKEN_SEPARATOR)


def token_count(packed: Column) -> Column:
    """Number of check-in tokens without exploding: 0 for NULL, 1 for ''."""
    return F.when(packed.isNull(), F.lit(0)).otherwise(F.size(split_tokens(packed)))


def split_categories(packed: Column) -> Column:
    """Category items, untrimmed and case kept; NULL gives NULL."""
    return F.split(packed, CATEGORY_SEPARATOR)


def explode_tokens(df: DataFrame, column: str, alias: str = "token") -> DataFrame:
    """One row per check-in token; a NULL list gives no row."""
    return df.withColumn(alias, F.explode(split_tokens(F.col(column))))


def explode_categories(df: DataFrame, column: str, alias: str = "category_business") -> DataFrame:
    """One row per category item; a NULL list gives no row."""
    return df.withColumn(alias, F.explode(split_categories(F.col(column))))
