"""Data-quality operators: reconciliation, reject routing, load audits, previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: source_rows, target_rows and their difference.

    Built as a union of two global counts pivoted into columns, so no cross join.
    """
    counts = (source.agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit("source"))
              .unionByName(target.agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit("target"))))
    wide = counts.groupBy().pivot("side", ["source", "target"]).agg(F.sum("n"))
    return wide.select(
        F.coalesce(F.col("source"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.col("target"), F.lit(0)).cast("long").alias("target_rows"),
    ).withColumn("difference", F.col("source_rows") - F.col("target_rows"))


def count_by_label(df: DataFrame, label: Column, labels: list[str], label_name: str,
                   count_name: str = "rows") -> DataFrame:
    """Rows per label with every label present (0 when absent), one row each."""
    spark = df.sparkSession
    wanted = spark.createDataFrame([(name,) for name in labels], f"{label_name} string")
    counted = df.groupBy(label.alias(label_name)).agg(F.count(F.lit(1)).alias(count_name))
    return (wanted.join(counted, label_name, "left")
            .select(label_name, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))


def preview(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """The first ``n`` rows in a fixed order (a per-partition top-n, then a merge)."""
    return df.orderBy(*order_by).limit(n)
