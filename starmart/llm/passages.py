"""Remove passages that an earlier document, or an earlier part of the same one, already holds.

Seed and extend. Of every 20 consecutive words (a window), the run of SEED words
with the smallest hash is the window's seed. Equal windows have equal seeds, so
documents need to meet only on their seeds, about one for seven words. From its
seed a match is extended both ways: first over all windows that chose the seed at
once, then, where documents part ways beside it, window by window. Windows found
in an earlier place add up to the maximal repeats.

Every repeat is compared with the earliest document alone, which a plain
aggregation finds, so a passage in a third of all documents makes no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.tables import KeyFilter, lookup_side, table, text_of
from starmart.session import saved

WINDOW, SEED = 20, 8
#: Text whose hashes a task holds at a time.
PART_BYTES = 4 << 20
#: An odd number to weigh the places of a run of words with.
_BASE = 0x9E3779B97F4A7C15


class _Runs:
    """Hashes of runs of consecutive words, from sums of word * base^place."""

    def __init__(self, words: list[bytes]):
        hashes = pd.util.hash_array(np.array(words, object), categorize=False)
        up, down = (np.concatenate([np.ones(1, np.uint64), np.full(len(words), base, np.uint64)]).cumprod(dtype=np.uint64)
                    for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1], dtype=np.uint64)])
        self.down = down

    def __call__(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        x = (self.sums[first + length] - self.sums[first]) * self.down[first]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x ^ (x >> np.uint64(29))).view(np.int64)


def _seeds(runs: _Runs, words: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of SEED words, and for each window the place of its smallest (the last of equal ones)."""
    hashes = runs(np.arange(words - SEED + 1), SEED)
    best, width, full = np.arange(len(hashes)), 1, window - SEED + 1
    while width < full:
        step = min(width, full - width)
        left, right = best[:-step], best[step:]
        best, width = np.where(hashes[right] <= hashes[left], right, left), width + step
    return hashes, best


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` cut so that a part holds little more than PART_BYTES of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(batch):
        after = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PART_BYTES, "right")) + 1
        yield batch.slice(first, after - first)
        first = after


def _matches(id_type: pa.DataType, window: int, each: bool) -> Callable:
    """A function for ``mapInArrow``: the seeds of each document, with the windows that chose them.

    Those start at ``at``. ``content`` is one hash of all the words they cover, or
    with ``each`` a list with a hash for every window.
    """
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int64()) if each else pa.int64()
        for batch in (part for whole in batches for part in _parts(whole)):
            owners, columns = [], []
            for row, text in enumerate(batch["text"]):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                if len(words) < window:
                    continue
                runs = _Runs(words)
                hashes, best = _seeds(runs, len(words), window)
                at = np.concatenate([[0], np.flatnonzero(np.diff(best)) + 1])
                count = np.diff(np.append(at, len(best)))
                content = runs(np.arange(len(best)), window) if each else runs(at, count + window - 1)
                owners.append(np.full(len(at), row))
                columns.append((at, count, hashes[best[at]], content))
            if owners:
                owner = pa.array(np.concatenate(owners))
                at, count, seed, content = map(np.concatenate, zip(*columns, strict=True))
                content = pa.array(content)
                if each:
                    content = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), content)
                yield pa.record_batch([batch["doc_id"].take(owner), batch["print"].take(owner), pa.array(at, pa.int32()),
                                       pa.array(count, pa.int32()), pa.array(seed), content.cast(kind)],
                                      names=["doc_id", "print", "at", "count", "seed", "content"])
    return matches


def _later(found: DataFrame) -> DataFrame:
    """Rows of ``found`` whose seed and content occur in a document with a smaller ``doc_id`` too."""
    # A least document that differs from the greatest: the content is shared.
    shared = lookup_side(found.groupBy("seed", "content").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                         .where("least != most").drop("most"))
    return found.join(shared, ["seed", "content"]).where("doc_id > least").select("doc_id", "print", "at", "count")


def _repeats(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, print, at, count``: runs of windows that a document with a smaller ``doc_id`` holds."""
    id_type = docs.schema["doc_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, print long, at int, count int, seed long, content "
    seeds = saved(docs.mapInArrow(_matches(to_arrow_type(id_type), window, False), schema + "long"))
    met = seeds.groupBy("seed").count().where("count > 1").select("seed")
    met = saved(KeyFilter(met).mark(seeds, F.col("seed"), "met").where("met").drop("met"))
    parting = (met.groupBy("seed").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b").select("seed"))
    each = KeyFilter(parting).mark(docs.mapInArrow(_matches(to_arrow_type(id_type), window, True), schema + "array<long>"),
                                   F.col("seed"), "parting").where("parting")
    each = saved(each.select("doc_id", "print", "at", "seed", F.posexplode("content").alias("n", "content")).select(
        "doc_id", "print", (F.col("at") + F.col("n")).alias("at"), F.lit(1).alias("count"), "seed", "content"))
    return _later(met).unionByName(_later(each))


def _cut(window: int) -> Callable:
    """A function for ``mapInArrow``: the words that stay, and the maximal repeats."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            sizes, kept, repeats = [], [], []
            for text, found in zip(batch["text"], batch["found"].to_pylist(), strict=True):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                sizes.append(len(words))
                edges = np.zeros(len(words) + 1, np.int64)
                for run in found or []:
                    edges[run["at"]] += 1
                    edges[run["at"] + run["count"] + window - 1] -= 1
                if len(words) > window:
                    own = _Runs(words)(np.arange(len(words) - window + 1), window)
                    again = np.flatnonzero(pd.Series(own).duplicated())
                    np.add.at(edges, again, 1)
                    np.add.at(edges, again + window, -1)
                gone = np.diff(np.cumsum(edges) > 0, prepend=False, append=False).nonzero()[0].reshape(-1, 2)
                repeats.append([{"first": a, "last": b} for a, b in gone.tolist()])
                for a, b in reversed(gone.tolist()):
                    del words[a:b]
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.string()), pa.array(repeats, spans)],
                                  names=["doc_id", "n_words", "kept", "repeats"])
    return cut


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``kept`` and ``repeats``.

    ``kept`` is the text less every passage of at least ``window`` words that also
    starts earlier, in a document with a smaller ``doc_id`` or before in the same
    one; its words are joined by single spaces. ``repeats`` gives those passages as
    word numbers, from ``first`` to before ``last``. Repeats are judged by the texts
    as given, not by what is left of them.

    NULL and empty texts have no words. Rows that share a ``doc_id`` are not earlier
    than each other. Rows without one are only compared with themselves. ``window``
    is at least SEED words. Memory in a task grows with its longest text.
    """
    rows = docs.select(docs["doc_id"], text_of(docs["text"]).alias("text")).withColumn("print", F.xxhash64("text"))
    found = saved(_repeats(rows.where("doc_id is not null"), window))
    found = found.groupBy("doc_id", "print").agg(F.collect_list(F.struct("at", "count")).alias("found"))
    # Texts without repeats need not move.
    marked = KeyFilter(found.select("print")).mark(rows, F.col("print"), "some")
    with_repeats = marked.where("some").join(found, ["doc_id", "print"], "left").select("doc_id", "text", "found")
    others = marked.where("not some").select("doc_id", "text", F.lit(None).cast(with_repeats.schema["found"].dataType).alias("found"))
    return with_repeats.unionByName(others).mapInArrow(
        _cut(window), f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, kept string, repeats array<struct<first:long,last:long>>")


def passage_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: its words, those in repeated passages, and a hash of the text without them."""
    gone = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    return without_repeats(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
