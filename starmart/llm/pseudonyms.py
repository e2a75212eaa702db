r"""Replace personal data by pseudonyms of the same format.

A number found in a text is checked (card numbers by their check digit, dates by
the calendar, and so on), then permuted within the set of valid values of its
format by a keyed Feistel network: two halves take turns in being shifted by a
keyed hash of the other. The same value always gives the same pseudonym, in every
document, and two values never share one. Signs between the digits stay in place.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import packed, table

#: Session setting with the secret key. Runs with the same key give the same pseudonyms.
KEY_SETTING = "spark.starmart.pseudonyms.key"
ROUNDS = 8

# One class for the whole domain: a repeated group would take stack for each of its labels.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?![\d/-])"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
KINDS = {"email": EMAIL, "address": ADDRESS, "date": DATE, "social": SOCIAL, "phone": PHONE, "card": CARD}
ANY = "|".join(KINDS.values())

#: Dates stay within their period of this many days, counted from 1920-01-01.
PERIOD_DAYS = 40_000
_ORIGIN = "1920-01-01"


def permuted(value: Column, high: int | Column, low: int | Column, tweak: Column) -> Column:
    """``value`` permuted within 0 .. high * low - 1, by the key and format in ``tweak``."""
    high, low = (x if isinstance(x, Column) else F.lit(x).cast("long") for x in (high, low))

    def shift(number: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", tweak, number.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        first = F.struct(((s["x"] + shift(i, s["y"]) % high) % high).alias("x"), s["y"].alias("y"))
        second = F.struct(s["x"].alias("x"), ((s["y"] + shift(i, s["x"]) % low) % low).alias("y"))
        return F.when(i % 2 == 1, first).otherwise(second)

    value = value.cast("long")
    # Taking the remainder off first keeps the division exact.
    halves = F.struct(((value - value % low) / low).cast("long").alias("x"), (value % low).alias("y"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda s: s["x"] * low + s["y"])


def _padded(value: Column, size: int | Column) -> Column:
    return F.lpad(value.cast("string"), size, F.lit("0"))


def _filled(form: Column, signs: Column) -> Column:
    """``form`` with its letters and digits replaced, in order, by those of ``signs``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def step(s: Column, i: Column) -> Column:
        sign = F.substr(form, i, F.lit(1))
        taken = F.struct(F.concat(s["text"], F.substr(signs, s["used"] + 1, F.lit(1))).alias("text"),
                         (s["used"] + 1).alias("used"))
        return F.when(sign.rlike("[A-Za-z0-9]"), taken).otherwise(
            F.struct(F.concat(s["text"], sign).alias("text"), s["used"].alias("used")))

    return F.aggregate(F.sequence(F.lit(1), F.length(form)), start, step, lambda s: s["text"])


def _check_sum(digits: Column) -> Column:
    """The sum that the check digit of a card number makes divisible by ten."""
    def part(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), part), F.lit(0), lambda a, b: a + b)


def _card(found: Column, digits: Column, key: str) -> Column:
    """The first digit, which tells the kind of issuer, stays; the last one is the check digit."""
    body = F.substr(digits, F.lit(2), F.length(digits) - 2)
    size = F.length(body)
    low = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
    high = F.pow(F.lit(10), size - F.floor(size / 2)).cast("long")
    new = F.concat(F.substr(digits, F.lit(1), F.lit(1)),
                   _padded(permuted(body, high, low, F.concat(F.lit(f"{key}:card:"), size.cast("string"))), size))
    check = (10 - _check_sum(F.concat(new, F.lit("0"))) % 10) % 10
    return F.when(_check_sum(digits) % 10 == 0, _filled(found, F.concat(new, check.cast("string"))))


def _phone(found: Column, digits: Column, key: str) -> Column:
    """Area and exchange codes start with 2 to 9; a country code stays."""
    own = F.substr(digits, F.length(digits) - 9, F.lit(10))
    area, exchange, line = (F.substr(own, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
    new = permuted(((area - 200) * 800 + exchange - 200) * 10_000 + line, 800, 8_000_000, F.lit(f"{key}:phone"))
    rest = new % 8_000_000
    signs = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), ((new - rest) / 8_000_000 + 200).cast("long").cast("string"),
                     ((rest - rest % 10_000) / 10_000 + 200).cast("long").cast("string"), _padded(rest % 10_000, 4))
    return F.when((area >= 200) & (exchange >= 200), _filled(found, signs))


def _social(found: Column, digits: Column, key: str) -> Column:
    """Valid are areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.substr(digits, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (4, 2), (6, 4)))
    place = area - 1 - (area > 666).cast("long")
    new = permuted((place * 99 + group - 1) * 9999 + serial - 1, 898, 99 * 9999, F.lit(f"{key}:social"))
    rest = new % (99 * 9999)
    first = ((new - rest) / (99 * 9999)).cast("long") + 1
    signs = F.concat(_padded(first + (first >= 666).cast("long"), 3),
                     _padded(((rest - rest % 9999) / 9999).cast("long") + 1, 2), _padded(rest % 9999 + 1, 4))
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), _filled(found, signs))


def _date(found: Column, digits: Column, key: str) -> Column:
    """Year first, or month, day and year between slashes."""
    slashed = found.contains("/")
    stated = F.when(slashed, F.regexp_replace(found, r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")).otherwise(found)
    days = F.date_diff(stated.try_cast("date"), F.lit(_ORIGIN).cast("date")).cast("long")
    period = days - F.pmod(days, F.lit(PERIOD_DAYS))
    new = F.date_add(F.lit(_ORIGIN).cast("date"), (period + permuted(
        days - period, 200, PERIOD_DAYS // 200, F.concat(F.lit(f"{key}:date:"), period.cast("string")))).cast("int"))
    signs = F.when(slashed, F.date_format(new, "MMddyyyy")).otherwise(F.date_format(new, "yyyyMMdd"))
    return F.when(days.isNotNull() & (F.length(signs) == 8), _filled(found, signs))


def _address(found: Column, digits: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    new = permuted(number, 1 << 16, 1 << 16, F.lit(f"{key}:address"))
    octets = [F.shiftright(new, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)]
    return F.when(~F.exists(parts, lambda p: p > 255), F.concat_ws(".", *octets))


def _email(found: Column, digits: Column, key: str) -> Column:
    """Letters and digits of the name, twelve at a time as a number in base 36. The domain stays.

    What comes before two dots in a row must do as a domain by itself.
    """
    domain = F.substring_index(F.substring_index(found, "@", -1), "..", 1)
    name = F.substring_index(found, "@", 1)
    signs = F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))

    def part(i: Column) -> Column:
        piece = F.substr(signs, i, F.lit(12))
        size = F.length(piece)
        low = F.pow(F.lit(36), F.floor(size / 2)).cast("long")
        high = F.pow(F.lit(36), size - F.floor(size / 2)).cast("long")
        new = permuted(F.conv(piece, 36, 10), high, low, F.concat(F.lit(f"{key}:email:"), i.cast("string"), F.lit(":"), size.cast("string")))
        return F.lower(_padded(F.conv(new.cast("string"), 10, 36), size))

    new = F.array_join(F.transform(F.sequence(F.lit(1), F.length(signs), F.lit(12)), part), "")
    return F.when((F.length(signs) > 0) & domain.rlike(r"\.[A-Za-z]{2}"), F.concat(_filled(name, new), F.lit("@"), F.substring_index(found, "@", -1)))


def _kind(found: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(found.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its new ``text`` and the ``kinds`` replaced, in order.

    What looks like personal data but is not valid stays as it is. NULL text
    stays NULL, with no kinds.
    """
    matches = F.transform(F.regexp_extract_all("row.text", F.lit(ANY), F.lit(0)),
                          lambda found: F.struct(found.alias("text"), _kind(found).alias("kind")))
    rows = packed(docs).withColumn("found", F.when(F.col("row.text").rlike(ANY), matches))

    def replaced(match: Column) -> Column:
        found, kind = match["text"], match["kind"]
        digits = F.regexp_replace(found, "[^0-9]", "")
        makers = {"email": _email, "address": _address, "date": _date, "social": _social, "phone": _phone, "card": _card}
        new = F.lit(None).cast("string")
        for name, make in makers.items():
            new = F.when(kind == name, make(found, digits, key)).otherwise(new)
        return F.struct(new.alias("text"), found.alias("old"), kind.alias("kind"))

    rows = rows.withColumn("new", F.transform("found", replaced))
    pieces = F.zip_with(F.split("row.text", ANY), "new", lambda a, b: F.concat(a, F.coalesce(b["text"], b["old"], F.lit(""))))
    kinds = F.transform(F.filter("new", lambda n: n["text"].isNotNull()), lambda n: n["kind"])
    return rows.select("row", F.when(F.col("found").isNull(), F.col("row.text")).otherwise(F.array_join(pieces, "")).alias("text"),
                       F.coalesce(kinds, F.array().cast("array<string>")).alias("kinds"))


def document_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: its text with pseudonyms, and how many of each kind were set.

    Without a key in the session's settings a new one is drawn that nobody keeps, so
    the pseudonyms can't be traced back, nor compared with those of another run.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    done = pseudonymised(table(spark, source_dir, "documents"), key)

    def count(name: str) -> Column:
        return F.size(F.filter("kinds", lambda kind: kind == name)).cast("long").alias(f"n_{name}")

    return done.select("row.doc_id", *map(count, KINDS), "text")
