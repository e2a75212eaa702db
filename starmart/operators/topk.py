"""Top-k per group.

``row_number() <= k`` over a partitioned window lets Spark insert a partial
window-group limit before the shuffle, so each map task forwards at most k rows
per group and a hot group never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_by: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def lower_median_from_histogram(hist: DataFrame, group_cols: list[str], value: str, count: str,
                                alias: str) -> DataFrame:
    """Smallest value whose cumulative count reaches half the group, from a
    (group, value, count) histogram; exact, and the window sees one row per
    distinct value only."""
    window = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*group_cols)
    cum = hist.withColumn("_cum", F.sum(count).over(window)).withColumn("_tot", F.sum(count).over(total))
    return cum.where(F.col("_cum") * 2 >= F.col("_tot")).groupBy(*group_cols).agg(F.min(value).alias(alias))
