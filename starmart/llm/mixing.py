"""Mix sources to target weights by entropy balancing.

Each source has a token constraint: the words taken from it should equal its
target. Of all document rates that meet the constraints, those closest to 1 in
relative entropy (weighted by words) are exponentially tilted:
``rate = exp(multiplier of the source)``. Newton steps on the convex dual find
the multipliers from word sums that Spark gathers per source. The rates are then
rounded to whole copies so that a source's total stays next to its target.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import SPACE, lookup_side, packed, table, text_of
from starmart.operators.keys import dense_keys
from starmart.session import saved

#: Rows that one rounding task holds; a larger source is dealt to several.
BLOCK_ROWS = 2_000


def _weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weights dealt to the sources in code-point order, NULL last."""
    ranks = dense_keys(sources, "source", "place")
    named = sources.join(ranks, "source", "left")
    place = F.coalesce(F.col("place"), F.lit(ranks.count() + 1))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return named.select("source", "words", "documents",
                        F.element_at(cycle, (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"))


def source_targets(sources: DataFrame, share: float, cap: float) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt by weight, at most ``cap`` times a source's own.

    What a capped source can't take is dealt again to the others. ``level`` is
    the words per unit of weight; it only rises, so the loop ends when no
    further source is capped.
    """
    total = (sources.agg(F.sum("words")).first()[0] or 0) * share
    limit, level, capped = F.col("words") * cap, 0.0, -1
    while True:
        full = F.col("weight") * level >= limit
        row = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
                          F.sum(full.cast("long"))).first()
        if row[2] is None or row[2] == capped or not row[1]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level) if row[1] else limit)
        level, capped = (total - row[0]) / row[1], row[2]


def balance(sources: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Add ``rate``, the tilt that solves each source's token constraint.

    The dual's slope for a source is its target less the words taken at the
    present multiplier, its curvature those words; both are sums by source, so a
    Newton step needs no further pass over the documents.
    """
    solved = sources.withColumn("multiplier", F.lit(0.0))
    open_rows = (F.col("target") > 0) & (F.col("words") > 0)
    while True:
        for _ in range(4):
            taken = F.col("words") * F.exp("multiplier")
            solved = solved.withColumn("multiplier", F.when(open_rows, F.col("multiplier") + F.col("target") / taken - 1))
        solved = saved(solved)
        gap = F.abs(F.col("words") * F.exp("multiplier") / F.col("target") - 1)
        if (solved.where(open_rows).agg(F.max(gap)).first()[0] or 0.0) <= tolerance:
            return solved.withColumn("rate", F.coalesce(F.exp("multiplier"), F.lit(0.0))).drop("multiplier")


def _copies(block: pa.Table, cap: int) -> pa.Table:
    """Whole copies for one block: the largest documents first, each making up for the rounding so far."""
    block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
    copies, ahead = [], 0.0
    for size, rate in zip(block["size"].to_pylist(), block["rate"].to_pylist(), strict=True):
        low = min(cap, math.floor(rate + 1e-6))
        high = min(cap, math.ceil(rate - 1e-6))
        # ahead: words taken so far beyond what the rates ask for
        count = high if size and ahead + (low + high) / 2 * size < rate * size else low
        ahead += (count - rate) * size
        copies.append(count)
    return block.drop(["rate", "block"]).append_column("copies", pa.array(copies, pa.int64()))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, cap: int = 2) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, source, size``, with how often the mix takes it.

    ``size`` counts words (NULL text: 0). Adds ``source_size``, ``target`` and
    ``copies`` (0 to ``cap``). Sources without words get target 0. NULL is a
    source of its own; repeated rows are rounded each for itself. Reruns agree.
    """
    sized = packed(docs).select(
        "row.doc_id", F.col("row.source").cast("string").alias("source"),
        F.regexp_count(text_of("row.text"), F.lit(f"[^{SPACE}]+")).cast("long").alias("size"))
    sized = saved(sized)
    sources = saved(_weights(
        saved(sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents"))), weights))
    plan = lookup_side(balance(source_targets(sources, share, cap)).select(
        F.col("source").alias("of"), F.col("words").alias("source_size"), "documents", "target", "rate"))
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"))
    return dealt.groupBy("source", "block").applyInArrow(
        lambda block: _copies(block, cap),
        f"doc_id {dict(dealt.dtypes)['doc_id']}, source string, size long, source_size long, target double, copies long")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows repeated or left out, all columns as given.

    Rows that share a ``doc_id`` are taken as often as the first of them.
    """
    taken = (mix(docs, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")))
    rows = packed(docs)
    return (rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words the mix takes."""
    return mix(table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
