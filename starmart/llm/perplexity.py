"""Quality classifier: perplexity under a character model of trusted text.

The model is an interpolated modified Kneser-Ney model of character triples.
Spark counts the triples of the trusted texts and joins the counts with those of
their contexts and endings, each dealt out by its key. The finished table is cut
into shards of bounded size by the character before the predicted one: a triple,
its context and everything it falls back to share that character, so a shard
scores its own positions and a document's scores just add up. Documents whose
perplexity lies above a quantile of the trusted texts in their language go.

Text that repeats the same words over and over is no surprise to such a model. So
the words that equal the one 1, 2, ... places before are counted too, and documents
with far more of them than trusted texts have go as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.overlap import word_hashes
from starmart.llm.tables import KeyFilter, lookup_side, packed, table
from starmart.session import saved

#: Triples in one shard; 16 bytes each in a task.
SHARD_ROWS = 2_000_000
#: Share of trusted texts whose perplexity lies below the threshold, and the room left above it.
QUANTILE = 0.99
MARGIN = 1.25
#: Surprise beyond the threshold, summed over a text in nats, that it takes to reject it: a few odd words don't.
EVIDENCE = 30.0
#: Distances at which repeated words are counted, and how many beyond the limit it takes to reject a text.
DISTANCES = 8
ECHOES = 5

_BITS = 21
_START = 0x10FFFF + 1
_SYMBOLS = float(_START + 1)


def _triples(text: str) -> np.ndarray:
    """Every three characters in a row, packed into one number; two start marks come first."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.concatenate([np.array([_START, _START], np.int64), points])
    return (points[:-2] << (2 * _BITS)) | (points[1:-1] << _BITS) | points[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch([pa.array(keys), pa.array(counts.astype(np.int64))], names=["triple", "n"])

    parts, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            parts.append(_triples(text.as_py()))
            size += len(parts[-1])
            if size >= 1_000_000:
                yield counted(parts)
                parts, size = [], 0
    if parts:
        yield counted(parts)


def _discounts(counts: DataFrame, column: str) -> list[float]:
    """The three discounts of modified Kneser-Ney, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, x or 0) for x in counts.agg(
        *[F.sum((F.col(column) == k).cast("long")) for k in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2)
    return [min(k - 0.01, max(0.01, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def _level(counts: DataFrame, count: str, context: list[str], discounts: list[float]) -> DataFrame:
    """Add each row's discounted share of its context (``own``) and what the context leaves over (``left``)."""
    size = F.least(F.col(count), F.lit(3)).cast("int")
    cut = F.element_at(F.array(*map(F.lit, discounts)), size)
    sums = counts.groupBy(*context).agg(F.sum(count).alias("all"), F.sum(cut).alias("cut"))
    return counts.join(sums, context).select(
        *counts.columns, ((F.col(count) - cut) / F.col("all")).alias("own"), (F.col("cut") / F.col("all")).alias("left"))


def train(texts: DataFrame) -> DataFrame:
    """Log-probabilities of the model of ``texts`` (column ``text``): ``last, level, key, value``.

    Level 3 holds triples seen, level 2 pairs, level 1 single characters; levels
    13 and 12 what a context leaves to the level below. ``last`` is the character
    before the predicted one (NULL for single characters, which fit any).
    """
    mask = (1 << _BITS) - 1
    counts = saved(texts.select("text").mapInArrow(_count, "triple long, n long")
                   .groupBy("triple").agg(F.sum("n").alias("n"))
                   .select((F.shiftright("triple", 2 * _BITS)).alias("a"),
                           F.shiftright("triple", _BITS).bitwiseAND(F.lit(mask)).alias("b"),
                           F.col("triple").bitwiseAND(F.lit(mask)).alias("c"), "n"))
    # Lower levels count in how many contexts a character occurs, not how often.
    pairs = saved(counts.groupBy("b", "c").agg(F.count(F.lit(1)).alias("before")))
    singles = saved(pairs.groupBy("c").agg(F.count(F.lit(1)).alias("before")).withColumn("any", F.lit(0)))
    one = _level(singles, "before", ["any"], _discounts(singles, "before")).select(
        "c", (F.col("own") + F.col("left") / _SYMBOLS).alias("p1"), F.col("left").alias("left1"))
    two = _level(pairs, "before", ["b"], _discounts(pairs, "before")).join(one.select("c", "p1"), "c").select(
        "b", "c", (F.col("own") + F.col("left") * F.col("p1")).alias("p2"), F.col("left").alias("left2"))
    two = saved(two)
    three = saved(_level(counts, "n", ["a", "b"], _discounts(counts, "n")).join(two.select("b", "c", "p2"), ["b", "c"]).select(
        "a", "b", "c", (F.col("own") + F.col("left") * F.col("p2")).alias("p3"), F.col("left").alias("left3")))

    def rows(df: DataFrame, last: Column, level: int, key: Column, value: str) -> DataFrame:
        return df.select(last.cast("long").alias("last"), F.lit(level).alias("level"), key.cast("long").alias("key"),
                         F.log(value).alias("value"))

    a, b, c = F.col("a"), F.col("b"), F.col("c")
    pair, context = F.shiftleft(b, _BITS).bitwiseOR(c), F.shiftleft(a, _BITS).bitwiseOR(b)
    unseen = one.select(F.lit(-1).cast("long").alias("c"), (F.col("left1") / _SYMBOLS).alias("p1")).limit(1)
    return (rows(three, b, 3, F.shiftleft(a, 2 * _BITS).bitwiseOR(pair), "p3")
            .unionByName(rows(three.select("a", "b", "left3").distinct(), b, 13, context, "left3"))
            .unionByName(rows(two, b, 2, pair, "p2"))
            .unionByName(rows(two.select("b", "left2").distinct(), b, 12, b, "left2"))
            .unionByName(rows(one.select("c", "p1").unionByName(unseen), F.lit(None), 1, c, "p1")))


class _Table:
    """Sorted keys with their values; what is missing gives NaN."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], np.nan)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], np.nan)


def _scores(levels: dict[int, _Table], triples: np.ndarray) -> np.ndarray:
    """Log-probability of the last character of each triple, from the longest context seen."""
    score = levels[3][triples]
    rest = np.flatnonzero(np.isnan(score))
    if rest.size:
        pairs = triples[rest] & ((1 << 2 * _BITS) - 1)
        low = levels[2][pairs]
        none = np.flatnonzero(np.isnan(low))
        if none.size:
            single = levels[1][pairs[none] & ((1 << _BITS) - 1)]
            single = np.where(np.isnan(single), levels[1][np.array([-1])], single)
            low[none] = single + np.nan_to_num(levels[12][pairs[none] >> _BITS])
        score[rest] = low + np.nan_to_num(levels[13][triples[rest] >> _BITS])
    return score


def _echoes(text: str) -> list[int]:
    """The number of words, then how many equal the word 1, 2, ... ``DISTANCES`` places before."""
    words = word_hashes(text)
    return [len(words), *(int((words[d:] == words[:-d]).sum()) for d in range(1, DISTANCES + 1))]


def _scorer(shard: pa.Table, part: int, parts: int) -> Callable:
    """For ``mapInArrow``: add to ``score`` the positions that this shard answers for."""
    level, key, value = (shard[name].to_numpy() for name in ("level", "key", "value"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = {k: _Table(key[level == k], value[level == k]) for k in (1, 2, 3, 12, 13)}
        for batch in batches:
            sums = []
            for text, before in zip(batch["row"].field("text"), batch["score"].to_pylist(), strict=True):
                triples = _triples(text.as_py() or "")
                if parts > 1:
                    triples = triples[((triples >> _BITS) & ((1 << _BITS) - 1)) % parts == part]
                # Slices keep the memory for a very long text small.
                sums.append(before + sum(float(_scores(levels, triples[i : i + 500_000]).sum())
                                         for i in range(0, len(triples), 500_000)))
            echoes = batch["echoes"] if part else pa.array(
                [_echoes(text.as_py() or "") for text in batch["row"].field("text")], pa.list_(pa.int64()))
            yield pa.record_batch([batch["row"], pa.array(sums, pa.float64()), echoes], names=["row", "score", "echoes"])
    return score


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row`` with its ``perplexity`` per character (NULL without text) and its ``echoes``."""
    model = saved(model)
    parts = max(1, -(-model.count() // SHARD_ROWS))
    scored = packed(docs).withColumn("score", F.lit(0.0)).withColumn("echoes", F.array().cast("array<long>"))
    for part in range(parts):
        mine = model.where(F.col("last").isNull() | (F.col("last") % parts == part))
        scored = (saved(scored) if part else scored).mapInArrow(
            _scorer(mine.select("level", "key", "value").toArrow(), part, parts), scored.schema)
    size = F.length("row.text")
    return scored.select("row", F.when(size > 0, F.exp(-F.col("score") / size)).alias("perplexity"), "echoes")


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All texts labelled as good and not toxic: ``doc_id, text, lang``."""
    good = saved(labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("good_id")).distinct())
    rows = packed(docs).select("row.doc_id", "row.text", F.col("row.lang").alias("lang")).where("length(text) > 0")
    # Keeps most other texts out of the shuffle that a large table of labels needs.
    rows = KeyFilter(good.select(F.xxhash64("good_id"))).mark(rows, F.xxhash64("doc_id"), "may").where("may").drop("may")
    return rows.join(lookup_side(good), F.col("doc_id") == F.col("good_id")).drop("good_id")


def _quantile(value: Column) -> Column:
    """The ``QUANTILE`` of ``value`` to three decimals, so that equal values are counted together."""
    return F.percentile(F.round(value, 3), F.lit(QUANTILE))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``perplexity``, its language's ``threshold`` and ``kept``.

    The model is fitted on half of the trusted texts, the thresholds on the
    other half: the ``QUANTILE`` of its perplexities by language, times
    ``MARGIN``. A language without trusted texts (or NULL) gets the threshold of
    all. Short texts go only on ``EVIDENCE``. Texts also go if they repeat words at
    some distance more than that quantile of all trusted texts, by over ``ECHOES``
    words. A row without text tells nothing of quality and goes; without any
    trusted text all rows with text stay.
    """
    trusted = saved(trusted_texts(docs, labels))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    model = saved(train(trusted.where(half)))
    held_out = saved(perplexities(trusted.where(~half), model).select("row.lang", "perplexity", "echoes"))
    # Logarithms keep few distinct values, however many texts there are.
    threshold = (F.exp(_quantile(F.log("perplexity"))) * MARGIN).alias("threshold")
    by_language = held_out.where("lang is not null").groupBy(F.col("lang").alias("of")).agg(threshold)
    shares = [_quantile(F.col("echoes")[d] / F.greatest(F.col("echoes")[0], F.lit(1))) for d in range(1, DISTANCES + 1)]
    overall, *limits = held_out.agg(threshold, *shares).first()
    scored = perplexities(docs, model).join(lookup_side(by_language), F.col("row.lang") == F.col("of"), "left")
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    excess = F.length("row.text") * F.log(F.col("perplexity") / threshold)
    echoes = F.greatest(*[F.col("echoes")[d] - F.lit(limit).cast("double") * F.col("echoes")[0]
                          for d, limit in enumerate(limits, 1)])
    fits = F.coalesce((excess <= EVIDENCE) & (echoes <= ECHOES), F.lit(True))
    return scored.select("row", "perplexity", threshold.alias("threshold"), (F.col("perplexity").isNotNull() & fits).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` less the rows that ``judged`` rejects, all columns as given."""
    return judged(docs, labels).where("kept").select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: its perplexity, the threshold of its language, and whether it stays."""
    return judged(table(spark, source_dir, "documents"), table(spark, source_dir, "labels")).select(
        "row.doc_id", "row.lang", "perplexity", "threshold", "kept")
