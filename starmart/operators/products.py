"""Items with the largest inner product for each query vector, found through an index.

The items are grouped into cells of similar vectors. A query looks into the few
cells whose centres promise most, so the work for one query grows with the
square root of the number of items rather than with the number itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.topk import top_k_per_group
from starmart.session import saved

MAX_CELLS = 4096
#: Vectors that the cell centres are learned from, for each cell. All items are indexed.
SAMPLE_PER_CELL = 256
#: Rows of one cell in one task.
CELL_ITEMS = 20_000
CELL_QUERIES = 100_000
_QUERIES_AT_ONCE = 1024


def _centres(items: DataFrame, count: int, seed: int) -> np.ndarray:
    cells = max(1, min(MAX_CELLS, math.isqrt(count)))
    share = min(1.0, SAMPLE_PER_CELL * cells / count)
    vectors = items.select(array_to_vector("vector").alias("features"))
    vectors = vectors.sample(share, seed) if share < 1 else vectors
    if cells == 1:
        return np.zeros((1, len(items.first()["vector"])))
    return np.array(KMeans(k=cells, maxIter=5, seed=seed).fit(vectors).clusterCenters())


def _with_cells(items: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each item with the cell of its nearest centre."""
    def assign(batches):
        for batch in batches:
            vectors = np.stack(batch["vector"].to_numpy()) if len(batch) else np.zeros((0, centres.shape[1]))
            distance = (centres ** 2).sum(axis=1) - 2 * vectors @ centres.T
            yield batch.assign(cell=distance.argmin(axis=1).astype("int32"))

    return items.mapInPandas(assign, "item long, vector array<float>, cell int")


def _with_probes(queries: DataFrame, centres: np.ndarray, sizes: np.ndarray, k: int, probes: int) -> DataFrame:
    """Each query once for every cell it looks into: the ``probes`` best, and more until ``k`` new items are sure."""
    def choose(batches):
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"].to_numpy())
            order = np.argsort(-(vectors @ centres.T), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            wanted = (before < (k + batch["n_seen"].to_numpy())[:, None]) | (np.arange(len(centres)) < probes)
            row, column = np.nonzero(wanted)
            yield pd.DataFrame({"query": batch["query"].to_numpy()[row], "vector": batch["vector"].to_numpy()[row],
                                "cell": order[row, column].astype("int32")})

    return queries.mapInPandas(choose, "query long, vector array<float>, cell int")


def _best_in_cell(k: int):
    def best(queries: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query": [], "item": [], "score": []})]
        if len(queries) and len(items):
            items = items.sort_values("item")
            ids, matrix = items["item"].to_numpy(), np.stack(items["vector"].to_numpy()).astype("float64").T
            for start in range(0, len(queries), _QUERIES_AT_ONCE):
                some = queries.iloc[start:start + _QUERIES_AT_ONCE]
                scores = np.stack(some["vector"].to_numpy()).astype("float64") @ matrix
                for row, seen in enumerate(some["seen"]):
                    if seen is not None:
                        scores[row, np.isin(ids, seen)] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, top, axis=1)
                row, column = np.nonzero(np.isfinite(found))
                parts.append(pd.DataFrame({"query": some["query"].to_numpy()[row], "item": ids[top[row, column]],
                                           "score": found[row, column]}))
        return pd.concat(parts).astype({"query": "int64", "item": "int64", "score": "float64"})

    return best


def largest_products(queries: DataFrame, items: DataFrame, seen: DataFrame, k: int, probes: int = 12, seed: int = 7) -> DataFrame:
    """``query, item, score, rank``: for each query the ``k`` items not seen by it with the largest inner product.

    ``queries`` has ``query, vector``, ``items`` has ``item, vector`` (longs and
    arrays of floats of one length), ``seen`` distinct pairs ``query, item``. Each query gets
    ``k`` items, or all that it hasn't seen if these are fewer. Which ones is
    approximate: more ``probes`` find more of the true best. Ties go to the smaller item.

    A cell that many queries look into is dealt to several tasks, and so is a cell of very many items.
    """
    count = items.count()
    if count == 0:
        return queries.select("query", F.lit(0).cast("long").alias("item"), F.lit(0.0).alias("score"), F.lit(0).alias("rank")).limit(0)
    centres = _centres(items, count, seed)
    placed = saved(_with_cells(items.select("item", "vector"), centres))
    per_cell = {row["cell"]: row["count"] for row in placed.groupBy("cell").count().collect()}  # at most MAX_CELLS rows
    sizes = np.array([per_cell.get(cell, 0) for cell in range(len(centres))])
    counted = queries.join(seen.groupBy("query").agg(F.count(F.lit(1)).alias("n_seen")), "query", "left").fillna(0, ["n_seen"])
    looked = saved(_with_probes(counted.select("query", "vector", "n_seen"), centres, sizes, k, probes))

    # How many tasks share a cell's queries, and how many its items.
    shares = F.broadcast(saved(looked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_QUERIES).cast("int").alias("query_parts"))
                               .join(placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ITEMS).cast("int").alias("item_parts")),
                                     "cell")))
    slices = placed.join(shares, "cell").withColumn("item_part", F.pmod(F.xxhash64("item"), "item_parts").cast("int"))
    known = (seen.join(slices.select("item", "cell", "item_part"), "item")
             .groupBy("query", "cell", "item_part").agg(F.collect_list("item").alias("seen")))
    left = (looked.join(shares, "cell").withColumn("item_part", F.explode(F.sequence(F.lit(0), F.col("item_parts") - 1)))
            .join(known, ["query", "cell", "item_part"], "left")
            .select("cell", "item_part", F.pmod(F.xxhash64("query"), "query_parts").cast("int").alias("query_part"),
                    "query", "vector", "seen"))
    right = slices.select("cell", "item_part", F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"),
                          "item", "vector")
    keys = ["cell", "item_part", "query_part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_best_in_cell(k), "query long, item long, score double")
    return top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("item").asc()], k)
