"""Iterative graph algorithms over edge DataFrames.

Each round is a handful of joins and aggregations; the round's result is saved
in the shared working folder, so lineage stays short and a lost executor only
costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root, saved


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_directions(edges)
    # Saved, so that Spark can split the neighbours of a large component's centre.
    low = saved(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = saved(edges.groupBy("a").agg(F.min("b").alias("m")))
    moved = (edges.join(low, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either is a centre or hangs on exactly one."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    mixed = roles.groupBy("node").agg(F.sum("hangs").alias("n"), F.min("hangs").alias("least"))
    return mixed.where((F.col("n") > 1) | ((F.col("n") == 1) & (F.col("least") == 0))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` (undirected). Alternating large-star
    and small-star rounds (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) turn each component into a star around its minimum in
    O(log^2 n) rounds; they go on until only stars are left. Returns
    (node, component).
    """
    current = saved(edges.where(F.col("a") != F.col("b"))
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(current):
        current = saved(_small_star(saved(_large_star(current))))
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots.join(members.select("node"), "node", "left_anti"))


def hits_authorities(edges: DataFrame, hub_col: str, auth_col: str, rounds: int = 20) -> DataFrame:
    """Authority scores of the HITS mutual-reinforcement iteration.

    ``edges`` holds distinct (hub, authority) pairs. Every hub starts at 1; each
    round sets authority = sum of its hubs' scores, scaled so the largest is 1,
    then hub = sum of its authorities' scores, scaled the same way. Only the
    maximum of each step reaches the driver, as one number.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(hub_col).alias("h"), F.col(auth_col).alias("x")).checkpoint(eager=True)
    hubs = e.select("h").distinct().withColumn("hs", F.lit(1.0))
    auth = None
    for _ in range(rounds):
        raw = e.join(hubs, "h").groupBy("x").agg(F.sum("hs").alias("xs")).checkpoint(eager=True)
        top = raw.agg(F.max("xs")).first()[0] or 1.0
        auth = raw.select("x", (F.col("xs") / F.lit(top)).alias("xs")).checkpoint(eager=True)
        raw_h = e.join(auth, "x").groupBy("h").agg(F.sum("xs").alias("hs")).checkpoint(eager=True)
        top_h = raw_h.agg(F.max("hs")).first()[0] or 1.0
        hubs = raw_h.select("h", (F.col("hs") / F.lit(top_h)).alias("hs")).checkpoint(eager=True)
    return auth.select(F.col("x").alias(auth_col), F.col("xs").alias("authority"))
