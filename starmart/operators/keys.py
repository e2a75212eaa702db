"""Surrogate keys.

Two ways to number rows 1..n in a fixed order:

* ``number_bounded`` uses one global window. Spark runs it in a single task, so
  it is only for inputs with a proven small bound, such as calendar days.
* ``dense_keys`` scales with the data: it range-partitions the distinct values,
  sorts each partition, saves that layout with a reliable checkpoint (so counts
  and numbering see exactly the same partitions, even after an executor loss),
  counts each partition, turns the counts into offsets (one row per partition,
  broadcast) and numbers rows inside each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def number_bounded(df: DataFrame, order_by: list[Column | str], key: str, offset: int = 0) -> DataFrame:
    """Add ``key`` = offset + 1, 2, ... in ``order_by`` order. Small inputs only."""
    window = Window.orderBy(*order_by)
    return df.withColumn(key, (F.row_number().over(window) + F.lit(offset)).cast("int"))


def dense_keys(df: DataFrame, column: str, key: str, partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column`` numbered 1..n in ascending order.

    The result is independent of how the input is partitioned and of how often
    a value repeats, so reruns give the same keys.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (values.repartitionByRange(n, F.col(column).asc())
                .sortWithinPartitions(F.col(column).asc())
                .checkpoint(eager=True))
    positioned = laid_out.select(
        column,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    # One row per partition: its size and the number of values before it.
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    return (positioned.join(F.broadcast(offsets), "_part")
            .select(column, (F.col("_offset") + F.col("_pos") + 1).alias(key)))


def max_key(dim: DataFrame, key: str) -> int:
    """Highest key in use, 0 for an empty table (one number to the driver)."""
    value = dim.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
