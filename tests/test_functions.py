"""Column functions on hand-written edge cases."""

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    flatten_newlines,
    normalize_city,
    read_int32,
    replace_commas,
    strict_datetime,
    tip_day,
    token_count,
    word_count,
)

CITY_CASES = [
    ("Phoenix, AZ", "Phoenix"),
    ("  north   las vegas ", "North Las Vegas"),
    ("St. Louis 63101", "St Louis"),
    ("WINSTON-SALEM", "Winston-salem"),
    ("O'Fallon", "O'fallon"),
    ("Montréal", "Montréal"),
    ("MONTRÉAL", "Montr Al"),
    ("Île Perrot", "Île Perrot"),
    ("Besançon", "Besan On"),
    ("12345", ""),
    (None, None),
    ("MONTRÉSOR", "Montr Sor"),
    ("Saint-Aubéron, QC", "Saint-aubéron"),
    ("st. orwell 19001", "St Orwell"),
    ("\tLas Vegas.", "Las Vegas"),
    ("LAS  VEGAS, NV", "Las Vegas"),
]


def _eval(spark, column_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(column_fn(F.col("v"))).collect()]


def test_normalize_city(spark):
    got = _eval(spark, normalize_city, [c for c, _ in CITY_CASES])
    assert got == [e for _, e in CITY_CASES]


def test_token_count(spark):
    assert _eval(spark, token_count, [None, "", "a,", "a, b,c,  d", "x"]) == [0, 1, 2, 4, 1]


def test_read_int32(spark):
    values = ["5", " 2", "-1", "+3", "n/a", "", None, "1.5", "99999999999", "0"]
    assert _eval(spark, read_int32, values) == [5, 2, -1, 3, None, None, None, None, None, 0]


def test_strict_datetime(spark):
    values = ["2020-01-02 10:00:00", " 2020-01-02 10:00:00 ", "2020-02-30 10:00:00", "2020-01-02T10:00:00",
              "2020-01-02", "junk", "", None, "2020-1-5 1:00:00", "2020-01-02 25:00:00"]
    got = _eval(spark, lambda c: strict_datetime(c).cast("string"), values)
    assert got == ["2020-01-02 10:00:00", "2020-01-02 10:00:00", None, None, None, None, None, None, None, None]


def test_tip_day(spark):
    values = ["2020-01-02 10:00:00", "2020-01-02", "2020-01-02T08:00:00", "2020/01/02 10:00", "01/02/2020",
              "2020-02-30 10:00:00", "junk", "", None, " 2020-01-03 09:00:00 ", "2020-01-02x"]
    got = _eval(spark, lambda c: tip_day(c).cast("string"), values)
    assert got == ["2020-01-02", "2020-01-02", "2020-01-02", None, None, None, None, None, None, "2020-01-03", None]


def test_word_count(spark):
    values = ["one two  three", "  lead and trail  ", "", "   ", None, "line\nbreak\ttab", "好吃 yes"]
    assert _eval(spark, word_count, values) == [3, 3, 0, 0, None, 3, 2]


@pytest.mark.parametrize("text,expected", [
    ("Good, cheap\nand quick", "Good; cheap and quick"),
    ("a\r\n\r\nb", "a b"),
    ("", ""),
    (None, None),
    ('say "hi", ok ', 'say "hi"; ok '),
])
def test_tip_text_cleaning(spark, text, expected):
    def clean(c):
        return replace_commas(flatten_newlines(c))

    once = _eval(spark, clean, [text])[0]
    assert once == expected
    assert _eval(spark, clean, [once])[0] == once
