r"""Drop lines that an earlier line repeats, exactly or but for one word.

Two lines lie within one edit of each other (a word replaced, put in or left out)
if they become equal once a word at the same place is deleted from both, or a word
from one of them. Such lines share their first or their last half, so the edit lies
in the other. For each half that occurs in another line too, a line emits the hash of
that half with every variant of the rest: whole, and with one word deleted. Lines meet
in an ordinary join on these hashes. Hashes travel alone first; only for those that
come twice do places follow. Only the earliest line of each meeting is kept at hand,
so a line that occurs in every document costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import KeyFilter, lookup_side, packed, table, text_of
from starmart.session import saved

#: Shorter lines go only if equal, unless asked otherwise: one word of few is too much of a change.
NEAR_WORDS = 5
WHOLE = -1


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word in it: ``place`` sorts as the documents do, ``line`` is a hash, ``size`` its words."""
    # Other white space becomes single spaces in the whole text at once, which spares a search in every line.
    # Each step is a column of its own, or Spark would repeat it wherever the next one names it.
    spaced = text_of("row.text")
    for sign in "\t\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(sign), F.lit(" "))
    plain = F.when(F.col("spaced").contains("  "), F.regexp_replace("spaced", " {2,}", " ")).otherwise(F.col("spaced"))
    texts = packed(docs).select("row.doc_id", spaced.alias("spaced")).select("doc_id", plain.alias("plain"))
    lines = texts.select("doc_id", F.posexplode(F.split("plain", "\n")).alias("number", "text"))
    lines = lines.withColumn("text", F.trim("text")).where("text != ''")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("number").alias("line_number"))
    size = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "))) + 1
    return lines.select(place.alias("place"), F.unhex(F.md5("text")).alias("line"), "text", size.alias("size"))


def _words(text: Column, count: Column) -> Column:
    """The first ``count`` words of a line, or the last ones if it is negative."""
    return F.call_function("substring_index", text, F.lit(" "), count)


def _halves(text: Column, size: Column) -> Column:
    """Both halves of a line as ``key``, a hash, and ``words``, how many from the start or, if negative, from the end.

    Halves are rounded down and up, to meet those of lines one word longer or shorter.
    """
    less = F.floor(size / 2).cast("int")
    return F.array_distinct(F.array(*[F.struct(F.xxhash64(F.lit(side), _words(text, count)).alias("key"), count.alias("words"))
                                      for half in (less, size - less) for side, count in (("first", half), ("last", -half))]))


def _variants(halves: DataFrame) -> DataFrame:
    """A hash of each half with the rest of its line, whole or without the word ``at``."""
    words, at, more = F.col("half.words"), F.col("at"), F.col("more")
    rest = F.when(words > 0, _words(F.col("text"), words - F.col("size"))).otherwise(_words(F.col("text"), words + F.col("size")))
    parts = halves.select("line", "place", "size", "half", (F.col("size") - F.abs(words)).alias("more"), rest.alias("part"))
    less = F.when(at == WHOLE, F.col("part")).otherwise(
        F.trim(F.concat(_words(F.col("part"), at), F.lit(" "), _words(F.col("part"), at + 1 - more))))
    return parts.withColumn("at", F.explode(F.sequence(F.lit(WHOLE), more - 1))).select(
        "line", "place", "size", "at", F.xxhash64("half.key", less).alias("rest"))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one word replaced, put in or left out turns ``a`` into ``b``."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    until = F.array_position(same, False).cast("int")  # the first word that differs, from 1
    more = F.size(a) - F.size(b)
    rest_a, rest_b = (F.slice(x, until + skip.cast("int"), F.size(x)) for x, skip in ((a, more >= 0), (b, more <= 0)))
    return (until > 0) & (F.abs(more) <= 1) & (rest_a == rest_b)


def _near(lines: DataFrame, halves: DataFrame, near_words: int) -> DataFrame:
    """``line`` and the place of the earliest other line within one edit, if that comes first."""
    half = halves.select("line", F.explode("halves").alias("half"))
    common = KeyFilter(half.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half"))
    some = common.mark(half, F.col("half"), "common").where("common").select("line").distinct()
    # Lines one word shorter can still be the earlier line.
    marked = KeyFilter(some.select(F.xxhash64("line"))).mark(lines.where(F.col("size") >= near_words - 1), F.xxhash64("line"), "wanted")
    texts = saved(marked.where("wanted").groupBy("line").agg(
        F.min("place").alias("place"), F.first("text").alias("text"), F.first("size").alias("size")))
    shared = texts.select("line", "place", "text", "size", F.explode(_halves(F.col("text"), F.col("size"))).alias("half"))
    variants = saved(_variants(common.mark(shared, F.col("half.key"), "common").where("common")))
    twice = KeyFilter(variants.groupBy("rest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rest"))
    met = saved(twice.mark(variants, F.col("rest"), "met").where("met"))
    first = saved(met.groupBy("rest", "at").agg(F.min(F.struct("place", "line")).alias("first"))
                  .groupBy("rest").agg(F.collect_list(F.struct("at", "first")).alias("firsts")))
    met = met.where(F.col("size") >= near_words).join(first, "rest")
    own = F.col("at")
    fits = F.filter("firsts", lambda f: F.when(own == WHOLE, f["at"] != WHOLE).otherwise((f["at"] == own) | (f["at"] == WHOLE)))
    best = F.array_min(F.transform(fits, lambda f: f["first"]))
    pairs = (met.select("line", "place", best.alias("best")).where("best.place < place")
             .groupBy("line").agg(F.min("best").alias("best")).select("line", "best.place", F.col("best.line").alias("other")))
    known = texts.select("line", "text")
    return (pairs.join(known, "line").join(known.toDF("other", "other_text"), "other")
            .where(_one_edit_apart(F.split("text", " "), F.split("other_text", " ")))
            .select("line", "other", F.col("place").alias("near")))


def _that_stay(near: DataFrame) -> DataFrame:
    """``near`` with the places of lines that go replaced by those of the lines they go for."""
    near = saved(near)
    while True:
        onward = near.select(F.col("line").alias("other"), F.col("other").alias("next"), F.col("near").alias("beyond"))
        moved = saved(near.join(onward, "other", "left"))
        if moved.where("next is not null").isEmpty():
            return near.drop("other")
        near = moved.select("line", F.coalesce("next", "other").alias("other"), F.coalesce("beyond", "near").alias("near"))


def repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """The lines to drop: ``doc_id, line_number``, what is kept instead, and whether it is ``equal``.

    Lines are numbered from 0 and compared word by word; blank ones are never
    dropped. A line goes if it equals an earlier one, or if it has at least
    ``near_words`` words (0 for all lines) and its first occurrence comes after a line
    within one edit. If that one goes for a line within one edit of its own, and so on,
    the last of them stays and is named for all. Earlier means the smaller ``doc_id``
    (NULL last), then the smaller number. Rows with the same ``doc_id`` share their
    places: a line at the place that is kept stays in all of them. NULL and empty texts
    have no lines. The time for one line grows with the square of its words.
    """
    lines = _lines(docs)
    halves = F.when(F.col("size") >= near_words - 1, _halves(F.col("text"), F.col("size"))["key"])
    outlines = saved(lines.select("place", "line", halves.alias("halves")))
    distinct = saved(outlines.groupBy("line").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"),
                                                  F.first("halves").alias("halves")))
    near = _that_stay(_near(lines, distinct.where("halves is not null"), near_words))
    kept = (distinct.where("n > 1").select("line", "first", F.lit(None).cast(near.schema["near"].dataType).alias("near"))
            .unionByName(near.select("line", F.lit(None).cast(near.schema["near"].dataType).alias("first"), "near"))
            .groupBy("line").agg(F.coalesce(F.min("near"), F.min("first")).alias("kept"), F.min("near").isNull().alias("equal")))
    return outlines.join(lookup_side(kept), "line").where("place != kept").select(
        "place.doc_id", "place.line_number", F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.line_number").alias("kept_line_number"), "equal")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts less the repeated lines, all other columns as given."""
    drops = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_number").alias("drops"))
    rows = packed(docs).join(drops, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drops"))
    text = F.when(F.col("drops").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(left, lambda number: F.get(lines, number)), "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_line_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per repeated line of the documents, with the place of the line kept instead."""
    return repeated_lines(table(spark, source_dir, "documents"))
