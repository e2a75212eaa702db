"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

A first look at every text yields its length without white space and a hash of
its first characters. Both come from the same scan, so the two coarse groupings
share one shuffle of small rows. Only texts that still share a group are hashed
in full. Which ones those are is carried to the scan in a bitmap of fixed size:
a false hit costs one more hash, and no text is moved to find out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import SPACE, KeyFilter, lookup_side, packed, table, text_of

PREFIX_CHARS = 256


def without_space(text: Column) -> Column:
    return F.regexp_replace(text_of(text), f"[{SPACE}]+", "")


def _outline(text: Column) -> Column:
    """Hash of a text's length and first characters."""
    bare = without_space(text)
    return F.xxhash64(F.length(bare), F.substring(bare, 1, PREFIX_CHARS))


def _marked(docs: DataFrame) -> DataFrame:
    """Rows with ``shared``: whether another row has the same length and prefix."""
    outline = _outline(F.col("row.text"))
    shared = docs.select(outline.alias("outline")).groupBy("outline").count().where("count > 1")
    return KeyFilter(shared.select("outline")).mark(docs, outline, "shared")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its group of equal texts.

    Texts are equal when they are the same after white space is deleted; NULL
    counts as empty. The row with the most characters stays, then the smallest
    ``doc_id`` (NULL last). Adds ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Rows that repeat a ``doc_id`` and its text can't be told
    apart and get the same answer; ``drop_exact_copies`` leaves one of them. An
    empty table gives an empty result.
    """
    rows = packed(docs)
    marked = _marked(rows)
    digest = F.sha2(without_space(F.col("row.text")), 256).alias("text_sha256")
    rank = F.struct((-F.length(text_of("row.text"))).alias("chars"), F.col("row.doc_id").isNull().alias("no_id"),
                    F.col("row.doc_id").alias("doc_id")).alias("rank")
    alone = marked.where(~F.col("shared")).select(
        "row", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest)
    several = marked.where("shared").select("row", rank, digest)
    groups = lookup_side(several.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), F.count(F.lit(1)).alias("group_size")))
    judged = several.join(groups, "text_sha256").select(
        "row", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("rank") == F.col("best")).alias("kept"), "text_sha256")
    return alone.unionByName(judged)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as given."""
    groups = exact_groups(docs).where("kept")
    alone = groups.where("group_size = 1").select("row.*")
    # A group's best row can itself be repeated.
    best = groups.where("group_size > 1").dropDuplicates(["text_sha256"]).select("row.*")
    return alone.unionByName(best)


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: the copy that stays, the group's size and the text's hash."""
    return exact_groups(table(spark, source_dir, "documents")).select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
