"""Benchmark decontamination with an Aho-Corasick automaton.

The normalised benchmark texts give windows of 13 words. An automaton over all
windows reads each normalised document once and reports every window in it; the
word positions found map back to character offsets in the original text. The
benchmark is taken in blocks of bounded size, each with an automaton of its own,
so memory in a task does not grow with the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.tables import packed, table, text_of
from starmart.session import saved

WINDOW = 13
#: Characters of all windows in one automaton; a node of it takes some 40 bytes.
BLOCK_CHARS = 2_000_000

#: Bytes of words stay, A-Z in lower case; all other ASCII becomes a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")


def normalised(text: str) -> str:
    """Words between single spaces, one character per UTF-8 byte."""
    return " " + b" ".join(w for w in words_of(text) if w).decode("latin-1") + " "


def _windows(text: str, size: int) -> set[str]:
    words = normalised(text).split(" ")[1:-1]
    if words == [""]:
        return set()
    return {" " + " ".join(words[i : i + size]) + " " for i in range(max(1, len(words) - size + 1))}


def _blocks(benchmark: DataFrame, size: int) -> Iterator[dict[str, list]]:
    """Windows with the items they stem from, as many at a time as one automaton holds."""
    block, chars = {}, 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        for window in _windows(text, size):
            chars += len(window) if window not in block else 0
            block.setdefault(window, []).append(item_id)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = {}, 0
    if block:
        yield block


def _finder(windows: dict[str, list], item_type: pa.DataType) -> Callable:
    """A function for ``mapInArrow`` that adds a block's hits to the column ``hits``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            automaton.add_word(window, (window.count(" ") - 1, items))
        automaton.make_automaton()
        for batch in batches:
            hits = [(old or []) + _hits(text.as_py() or "", automaton)
                    for text, old in zip(batch["row"].field("text"), batch["hits"].to_pylist(), strict=True)]
            kind = pa.list_(pa.struct([("item_id", item_type), ("first", pa.int64()), ("last", pa.int64()),
                                       ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch["row"], pa.array(hits, kind)], names=["row", "hits"])
    return find


def _hits(text: str, automaton: ahocorasick.Automaton) -> list[dict]:
    """Runs of words covered by one item's windows, as word numbers and as characters of ``text``."""
    plain = normalised(text)
    found = list(automaton.iter(plain))
    if not found:
        return []
    gaps = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
    runs: dict = {}
    for end, (size, items) in found:
        last = int(np.searchsorted(gaps, end))
        for item in items:
            own = runs.setdefault(item, [])
            if own and last - size <= own[-1][1]:
                own[-1] = (min(own[-1][0], last - size), last)
            else:
                own.append((last - size, last))
    spans = [m.span() for m in _WORD.finditer(text)]
    return [{"item_id": item, "first": a, "last": b, "start": spans[a][0], "end": spans[b - 1][1]}
            for item, own in runs.items() for a, b in own]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``hits``, the passages it shares with ``benchmark``.

    A hit names an item and gives its run of words (``first`` to before
    ``last``, counted from 0) and of characters (``start`` to before ``end``).
    Items of fewer than ``window`` words count when they occur whole. Texts that
    are NULL or hold no word have no hits and cause none.
    """
    item_type = benchmark.schema["item_id"].dataType
    empty = F.array().cast(f"array<struct<item_id:{item_type.simpleString()},first:bigint,last:bigint,start:bigint,end:bigint>>")
    rows = packed(docs).select("row", empty.alias("hits"))
    first = True
    for windows in _blocks(benchmark, window):
        rows = rows if first else saved(rows)
        rows = rows.mapInArrow(_finder(windows, to_arrow_type(item_type)), rows.schema)
        first = False
    return rows


def words_hit(hits: Column) -> Column:
    """How many words the hits cover together."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reached"))
    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["first"].alias("first"), h["last"].alias("last"))))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["total"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], a["reached"]))).alias("total"),
        F.greatest(a["reached"], s["last"]).alias("reached")), lambda a: a["total"])


def count_words(text: Column) -> Column:
    return F.regexp_count(text_of(text), F.lit(_WORD.pattern)).cast("long")


def is_contaminated(hits: Column, words: Column) -> Column:
    """At least one word in twenty is hit."""
    return (F.size(hits) > 0) & (20 * words_hit(hits) >= words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the contaminated rows, all columns as given."""
    found = benchmark_hits(docs, benchmark)
    return found.where(~is_contaminated(F.col("hits"), count_words(F.col("row.text")))).select("row.*")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: its words, those hit by benchmark windows, and the items found."""
    found = benchmark_hits(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    counted = found.select("row.doc_id", count_words(F.col("row.text")).alias("n_words"),
                           words_hit(F.col("hits")).alias("n_hit"), items.alias("items"), "hits")
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("hits"), F.col("n_words")).alias("contaminated"))
