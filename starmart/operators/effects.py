"""Effects of two kinds of members on a shared value, by regularised least squares."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import saved


def solve_effects(values: DataFrame, row: str, column: str, value: str, penalty: float, tolerance: float = 1e-5) -> DataFrame:
    """The effect of every ``row`` member: ``row, n, effect``.

    Every value is explained as the effect of its ``row`` plus that of its
    ``column`` member, so that the squared errors plus ``penalty`` times all squared
    effects are least. The column effects are eliminated, and conjugate gradients
    solve what is left. A round costs two joins with the counts per pair; only sums
    reach the driver. No effect is further than ``tolerance`` from its solution,
    because the system's eigenvalues are all at least ``penalty``.
    """
    pairs = saved(values.groupBy(row, column).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")))
    columns = saved(pairs.groupBy(column).agg((F.sum("n") + penalty).alias("weight"), F.sum("total").alias("sum")))
    pairs = saved(pairs.join(columns, column).select(
        row, column, "n", "total", (F.col("n") / F.col("weight")).alias("part"), (F.col("sum") / F.col("weight")).alias("mean")))
    state = saved(pairs.groupBy(row).agg(F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("rest"))
                  .select(row, "n", (F.col("n") + penalty).alias("weight"), F.lit(0.0).alias("effect"), "rest",
                          F.lit(0.0).alias("way")))

    def sizes() -> tuple[float, float]:
        """The squares of what is left, plain and weighted."""
        found = state.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / F.col("weight"))).first()
        return found[0] or 0.0, found[1] or 0.0

    (left, weighted), turn = sizes(), 0.0
    while math.sqrt(left) > tolerance * penalty:
        state = saved(state.withColumn("way", F.col("rest") / F.col("weight") + turn * F.col("way")))
        along = saved(pairs.join(state.select(row, "way"), row).groupBy(column).agg(F.sum(F.col("part") * F.col("way")).alias("along")))
        back = pairs.join(along, column).groupBy(row).agg(F.sum(F.col("n") * F.col("along")).alias("back"))
        state = saved(state.join(back, row).withColumn("change", F.col("weight") * F.col("way") - F.col("back")).drop("back"))
        step = weighted / state.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        state = saved(state.select(row, "n", "weight", (F.col("effect") + step * F.col("way")).alias("effect"),
                                   (F.col("rest") - step * F.col("change")).alias("rest"), "way"))
        before, (left, weighted) = weighted, sizes()
        turn = weighted / before
    return state.select(row, "n", "effect")
