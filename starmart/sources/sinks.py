"""Writers for warehouse tables: Parquet folders by default, or a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.stores import JdbcTarget


def overwrite_table(df: DataFrame, target: str | JdbcTarget, name: str) -> None:
    """Full refresh of one table. Deterministic inputs make a rerun rewrite it identically."""
    if isinstance(target, JdbcTarget):
        target.write(df, name, "overwrite")
    else:
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")


def append_table(df: DataFrame, target: str | JdbcTarget, name: str) -> None:
    """Add rows to a table, matching columns by name."""
    if isinstance(target, JdbcTarget):
        target.write(df, name, "append")
    else:
        df.write.mode("append").parquet(f"{target.rstrip('/')}/{name}")


def read_warehouse_table(spark: SparkSession, target: str | JdbcTarget, name: str) -> DataFrame:
    """Read back a table that an earlier job loaded."""
    if isinstance(target, JdbcTarget):
        return target.read(spark, name)
    return spark.read.parquet(f"{target.rstrip('/')}/{name}")


def export_csv(df: DataFrame, path: str) -> None:
    """Replace a folder with comma-separated text that has a header line.

    NULLs are written as empty fields, empty texts as quoted ones. Part files are
    written in parallel.
    """
    (df.write.mode("overwrite").option("header", "true").option("delimiter", ",")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""').csv(path))
