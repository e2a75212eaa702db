"""Counting item pairs that share a group member.

A group of n items makes n^2 / 2 pairs, so pairs are never shuffled. The groups'
lists of items travel instead: every pair is counted in the part of its lesser item,
and a list goes once to each part that one of its items belongs to. There are as many
parts as it takes to count each in memory, so a hot group's pairs are spread too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import dense_keys
from starmart.session import saved

#: Pairs that one task counts, on average.
PART_PAIRS = 2_000_000


def co_occurrence_counts(members: DataFrame, group_col: str, item_col: str, least: int = 1, part_pairs: int = PART_PAIRS) -> DataFrame:
    """(item_a, item_b, groups): distinct groups containing both, item_a < item_b, where these are ``least`` or more.

    ``members`` must hold distinct (group, item) rows without NULLs.
    """
    members = saved(members.select(group_col, item_col))
    # Numbers follow the order of the items.
    numbers = saved(dense_keys(members, item_col, "_item").select(item_col, F.col("_item").cast("int").alias("_item")))
    lists = saved(members.join(numbers, item_col).groupBy(group_col).agg(F.sort_array(F.collect_list("_item")).alias("items"))
                  .where(F.size("items") > 1).select("items"))
    size = F.size("items")
    total = lists.agg(F.sum(size.cast("long") * (size - 1) / 2)).first()[0] or 0
    parts = int(total // part_pairs) + members.sparkSession.sparkContext.defaultParallelism

    sent = lists.select("items", F.explode(F.array_distinct(F.transform(F.slice("items", 1, size - 1), lambda item: item % parts))).alias("part"))
    firsts = F.filter(F.sequence(F.lit(1), size - 1), lambda at: F.element_at("items", at) % parts == F.col("part"))
    pairs = (sent.repartitionById(parts, F.col("part")).select("part", "items", F.explode(firsts).alias("at"))
             .select("part", F.element_at("items", F.col("at")).alias("a"), F.explode(F.slice("items", F.col("at") + 1, size)).alias("b")))
    # Saved, so that Spark knows how many there are before it joins them.
    counts = saved(pairs.groupBy("part", "a", "b").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") >= least).drop("part"))
    return (counts.join(numbers.select(F.col(item_col).alias("item_a"), F.col("_item").alias("a")), "a")
            .join(numbers.select(F.col(item_col).alias("item_b"), F.col("_item").alias("b")), "b").select("item_a", "item_b", "groups"))
