"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

The n-grams of a document are hashed into groups; the counts of the groups are a
point, and the summed minima of two points bound how much two documents can
share. Points are searched in packed R-trees, whose nodes carry the largest count
of each group below them.

In as many dimensions as the bound needs, boxes over a whole corpus overlap and
exclude nothing. So the corpus is first parted without losing a pair: similar
sets differ in at most ``d`` n-grams, so of ``d + k`` blocks of groups at least ``k``
are equal in both. Of its blocks each document therefore leaves out the ``k - 1`` that
are most common in the corpus, such as those of widespread passages, and still shares
one with every similar document. Documents connected by equal blocks make up a
cluster, and each cluster has its own trees. A large cluster is searched in parts, against a
bounded number of its documents at a time, until what remains is connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import KeyFilter, lookup_side, packed, table
from starmart.session import saved
from starmart.operators.graph import connected_components

WORDS = 3
PERCENT = 90
#: Dimensions of a point, documents in a leaf of a tree, in a tree, and searched in one task.
GROUPS, LEAF, TREE, PART = 64, 16, 128, 512
#: Trees for one cluster in a round of the search.
TREES = 16

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the last step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 1 << 12), _powers(pow(_BASE, -1, 1 << 64), 1 << 12)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, A-Z in lower case; words stand between ASCII white space."""
    global _UP, _DOWN
    data, at, parts = text.encode("utf-8", "surrogatepass").translate(_LOWER), 0, []
    while at < len(data):
        end = at + _SLICE
        if end < len(data):  # not within a word
            cuts = [i for i in (data.find(bytes([c]), end) for c in (32, 9, 10, 11, 12, 13)) if i >= 0]
            end = min(cuts, default=len(data))
        own = np.frombuffer(data[at:end], np.uint8)
        at = end
        if len(own) >= len(_UP):
            _UP, _DOWN = _powers(_BASE, 2 * len(own)), _powers(pow(_BASE, -1, 1 << 64), 2 * len(own))
        inside = np.zeros(len(own) + 2, np.int8)
        inside[1:-1] = (own != 32) & ((own < 9) | (own > 13))
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        # Sums of byte * base^position, shifted back to the start of each word.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((own.astype(np.uint64) + np.uint64(1)) * _UP[: len(own)], dtype=np.uint64)])
        parts.append(_mixed((sums[ends] - sums[starts]) * _DOWN[starts]))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-grams of ``text``; a shorter text is one as a whole."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total * np.uint64(3) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(total)


def _class_of(size: int, percent: int) -> list[tuple[int, int, int]]:
    """Number, largest difference and blocks of the size class of ``size``, and of the one below.

    Classes are so wide that similar sets lie in the same or in neighbouring
    ones. The smaller set of a pair has fewer than ``upper`` n-grams, which bounds
    how many the two can differ in. There are spare blocks, a tenth to leave out and
    some for those that will be empty.
    """
    number, lower, found = 0, 1, []
    while lower <= size:
        upper = lower * 100 // percent + 1
        differ = (upper - 1) * (100 - percent) // percent
        blocks = differ + 1 + differ // 10
        empty = blocks * math.exp(-lower / blocks)
        found.append((number, differ, blocks + int(empty + 3 * math.sqrt(empty))))
        number, lower = number + 1, upper
    return found[-2:]


def _block_keys(own: np.ndarray, classes: list[tuple[int, int, int]]) -> tuple[np.ndarray, list[int]]:
    """A key for each block of groups, from the counts in it: equal keys mean equal blocks.

    Also how many of them a similar set has at least, for classes of even and of odd
    numbers; a key's last bit tells which it belongs to. Empty blocks would connect
    unrelated documents. They get a key only if all filled ones might differ.
    """
    keys, common = [], [1, 1]
    for number, differ, blocks in classes:
        counts = np.zeros(blocks, np.uint64)
        np.add.at(counts, (own >> np.uint64(32)) % np.uint64(blocks), _mixed(own))
        own_keys = _mixed(counts + np.arange(blocks, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(number + 1))
        own_keys = (own_keys & ~np.uint64(1)) | np.uint64(number % 2)
        filled = counts != 0
        common[number % 2] = max(1, int(filled.sum()) - differ)
        keys.append(own_keys[filled] if filled.sum() > differ else own_keys)
    return np.concatenate(keys).view(np.int64), common


def _outlines(words: int, percent: int) -> Callable:
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict = {}
        for batch in batches:
            sizes, nodes, keys, common = [], [], [], []
            for text in batch["text"]:
                own = shingles(text.as_py() or "", words)
                sizes.append(len(own))
                nodes.append(int(_mixed(own).sum(dtype=np.uint64).view(np.int64)) if len(own) else None)
                if len(own) not in classes:
                    classes[len(own)] = _class_of(len(own), percent)
                own_keys, own_common = _block_keys(own, classes[len(own)]) if len(own) else (np.zeros(0, np.int64), [1, 1])
                keys.append(own_keys)
                common.append(own_common)
            ends = np.cumsum([0, *map(len, keys)])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(common, pa.list_(pa.int32())),
                 pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate(keys))).cast(pa.list_(pa.int64()))],
                names=["doc_id", "size", "node", "common", "keys"])
    return outline


def _sets(words: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, node, cluster in zip(batch["text"], batch["node"].to_pylist(), batch["cluster"].to_pylist(), strict=True):
                own = shingles(text.as_py() or "", words)
                # Another row with the same doc_id can hold another text.
                if len(own) and int(_mixed(own).sum(dtype=np.uint64).view(np.int64)) == node:
                    yield pa.record_batch([pa.array([cluster], pa.int64()), pa.array([node], pa.int64()),
                                           pa.array([own.view(np.int64)], pa.list_(pa.int64()))], names=["cluster", "node", "own"])
    return sets


def _tree_links(percent: int) -> Callable:
    """Links within one part of a cluster and the documents in its tree: each connected document with one of its group."""
    def links(rows: pa.Table) -> pa.Table:
        # A document of the tree that is also searched in this part comes twice; both stand for the same node.
        nodes, in_tree = rows["node"].to_pylist(), np.array(rows["in_tree"].to_pylist())
        sets = [np.array(x.values) for x in rows["own"]]
        sizes = np.array(list(map(len, sets)))
        points = np.array([np.bincount(x.view(np.uint64) % np.uint64(GROUPS), minlength=GROUPS) for x in sets])
        held = np.flatnonzero(in_tree)
        held = held[np.argsort(sizes[held], kind="stable")]
        leaves = [held[i : i + LEAF] for i in range(0, len(held), LEAF)]
        corners = np.array([points[leaf].max(axis=0) for leaf in leaves])
        least = np.array([sizes[leaf].min() for leaf in leaves])
        root = list(range(len(nodes)))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        def enough(shared: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
            return (100 + percent) * shared >= percent * (other + size)

        for x in range(len(nodes)):
            near = np.flatnonzero(enough(np.minimum(corners, points[x]).sum(axis=1), least, sizes[x]))
            if not len(near):
                continue
            found = np.concatenate([leaves[i] for i in near])
            found = found[enough(np.minimum(points[found], points[x]).sum(axis=1), sizes[found], sizes[x])]
            for y in found.tolist():
                if top(x) != top(y) and enough(len(np.intersect1d(sets[x], sets[y], assume_unique=True)), sizes[y], sizes[x]):
                    # The smallest node leads, as it will in the components.
                    low, high = sorted((top(x), top(y)), key=nodes.__getitem__)
                    root[high] = low
        joined = [x for x in range(len(nodes)) if nodes[top(x)] != nodes[x]]
        return pa.table({"a": pa.array([nodes[x] for x in joined], pa.int64()),
                         "b": pa.array([nodes[top(x)] for x in joined], pa.int64())})
    return links


def _searched(sets: DataFrame, tree: DataFrame, percent: int) -> DataFrame:
    """Links between the documents of each cluster and those of it in ``tree``."""
    sizes = lookup_side(sets.join(tree.select("cluster").distinct(), "cluster", "left_semi").groupBy("cluster").agg(
        F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")))
    # Every part of a cluster meets every tree of it.
    trees = lookup_side(tree.groupBy("cluster").agg(F.collect_set("tree").alias("trees")))
    own = sets.join(sizes, "cluster").join(trees, "cluster")
    searched = own.select("cluster", "node", "own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"),
                          F.explode("trees").alias("tree"), F.lit(False).alias("in_tree"))
    held = own.join(tree.select("node", "tree"), "node").select(
        "cluster", "node", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "tree",
        F.lit(True).alias("in_tree"))
    return searched.unionByName(held).groupBy("cluster", "part", "tree").applyInArrow(_tree_links(percent), "a long, b long")


def _trees(nodes: DataFrame, trees: Column) -> DataFrame:
    """Documents of each cluster dealt to ``trees`` trees; what a full tree can't hold is left out."""
    # Spark keeps the first TREE rows of a tree before the shuffle, so that a large cluster doesn't reach one task.
    order = Window.partitionBy("cluster", "tree").orderBy("node")
    dealt = nodes.select("cluster", "node", F.pmod(F.xxhash64("node"), trees).cast("int").alias("tree"))
    return saved(dealt.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TREE).drop("n"))


def _linked(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all documents with a similar one.

    Documents once in a tree have been compared with their whole cluster. The
    search ends when the others are connected within each cluster.
    """
    tree = _trees(sets, F.lit(1))
    links, waiting = saved(_searched(sets, tree, percent)), sets.select("cluster", "node")
    while True:
        components = saved(connected_components(links))
        waiting = saved(waiting.join(tree.select("node"), "node", "left_anti"))
        if waiting.isEmpty():
            return components
        labelled = waiting.join(components, "node", "left").withColumn("label", F.coalesce("component", "node"))
        main = (labelled.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                                        (F.sum("n") - F.max("n")).alias("others")))
        tree = _trees(labelled.join(saved(main), "cluster").where("label != main"),
                      F.least(F.lit(TREES), F.ceil(F.col("others") / TREE)))
        if tree.isEmpty():
            return components
        links = saved(links.unionByName(_searched(sets, tree, percent)))


def _candidates(outlines: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all documents with an equal block among their less common ones."""
    blocks = outlines.select("node", "common", F.explode("keys").alias("key"))
    shared = saved(blocks.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n"))
                   .where("first != last").select("key", "n"))
    met = KeyFilter(shared.select("key")).mark(blocks, F.col("key"), "may").where("may").join(shared, "key")
    odd = F.pmod("key", F.lit(2)).cast("int")
    ranked = met.groupBy("node", odd.alias("odd")).agg(
        F.sort_array(F.collect_set(F.struct("n", "key"))).alias("keys"), F.max(F.get("common", odd)).alias("common"))
    rare = saved(ranked.select("node", F.explode(F.slice("keys", F.lit(1), F.greatest(F.lit(0), F.size("keys") - F.col("common") + 1)))
                               .alias("k")).select("node", "k.key"))
    first = saved(rare.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last").select("key", "first"))
    return rare.join(first, "key").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-grams share at least
    ``percent`` % of their union; ``component_id`` is the smallest ``doc_id`` that
    links lead to. Texts without words (or NULL) are linked with nothing. Rows
    without a ``doc_id`` follow equal texts, else their component is NULL.
    """
    rows = packed(docs).select("row.doc_id", "row.text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # The keys are worked out again where they are needed: they take as much room as the texts.
    outlines = rows.mapInArrow(_outlines(words, percent), f"doc_id {id_type}, size long, node long, common array<int>, keys array<long>")
    prints = saved(outlines.select("doc_id", "size", "node"))
    clusters = connected_components(_candidates(outlines)).select("node", F.col("component").alias("cluster"))

    # One document stands for all with its set of n-grams.
    numbered = prints.where("doc_id is not null").select("node", "doc_id").join(lookup_side(clusters), "node")
    chosen = lookup_side(numbered.groupBy("node", "cluster").agg(F.min("doc_id").alias("of")))
    texts = rows.join(chosen, F.col("doc_id") == F.col("of")).select("text", "node", "cluster")
    sets = saved(texts.mapInArrow(_sets(words), "cluster long, node long, own array<long>").dropDuplicates(["node"]))
    components = lookup_side(_linked(sets, percent))

    rooted = prints.select("doc_id", "size", "node").join(components, "node", "left").withColumn("root", F.coalesce("component", "node"))
    labels = lookup_side(rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("root", "least"))
    return rooted.join(labels, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each component, all columns as given."""
    others = near_duplicates(docs, **options).where("doc_id != component_id").select(F.col("doc_id").alias("other")).distinct()
    return packed(docs).join(lookup_side(others), F.col("row.doc_id") == F.col("other"), "left_anti").select("row.*")


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: the size of its set of 3-grams and its component."""
    return near_duplicates(table(spark, source_dir, "documents"))
