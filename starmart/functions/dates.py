"""Strict date parsing. Malformed input gives NULL (never an error), whatever the
session's ANSI setting, and no time-zone conversion is involved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_PREFIX_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(\z| |T)"


def strict_datetime(text: Column) -> Column:
    """Timestamp (without time zone) of text that, trimmed of spaces, is exactly
    ``yyyy-MM-dd HH:mm:ss`` and a real date-time; otherwise NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DATETIME_SHAPE), t.try_cast("timestamp_ntz"))


def tip_day(text: Column) -> Column:
    """Calendar day of a tip's date text: the real date ``yyyy-MM-dd`` that starts
    the trimmed text, followed by the end, a space or ``T``; otherwise NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DAY_PREFIX_SHAPE), F.substring(t, 1, 10).try_cast("date"))


def calendar_day(ts: Column) -> Column:
    """Calendar date of a timestamp or date column."""
    return ts.cast("date")
