"""Shared helpers: reading a table, packing rows, choosing how to join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookups import checked_broadcast
from starmart.session import saved

#: Characters that count as white space, as a regular-expression class body.
SPACE = r"\x20\x09-\x0D"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed(df: DataFrame) -> DataFrame:
    """One struct column ``row``, so that added columns never clash with given ones."""
    return df.select(F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row"))


def text_of(column: str | Column) -> Column:
    """The text, NULL read as empty."""
    return F.coalesce(column if isinstance(column, Column) else F.col(column), F.lit(""))


def lookup_side(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """A saved table to join against: broadcast while small, else a shuffle join.

    Being saved first, it lets Spark split a hot key of the other side.
    """
    return checked_broadcast(saved(df), max_rows)


class KeyFilter:
    """A set of hashed keys as a bitmap that every task can hold: no false misses, few false hits.

    It has 16 bits for each key, and at most 2^27: 4,096 rows of 4 KB to
    broadcast, however many keys there are. Beyond that it lets more rows pass.
    """

    def __init__(self, keys: DataFrame):
        """``keys``: one column of longs."""
        keys = saved(keys.toDF("key"))
        self.bits = min(1 << 27, max(1 << 15, 1 << (16 * keys.count()).bit_length()))
        slot = self._slot(F.col("key"))
        self.rows = saved(keys.select(slot.alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("_bucket"))
                          .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("_bits")))

    def _slot(self, key: Column) -> Column:
        return F.pmod(key, F.lit(self.bits)) + 1

    def mark(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """``df`` with the boolean ``name``: whether ``key`` may be in the set."""
        found = df.withColumn("_slot", self._slot(key)).join(
            F.broadcast(self.rows), F.expr("bitmap_bucket_number(_slot)") == F.col("_bucket"), "left")
        byte = F.conv(F.hex(F.expr("substring(_bits, cast(bitmap_bit_position(_slot) div 8 as int) + 1, 1)")), 16, 10)
        is_set = byte.cast("int").bitwiseAND(F.expr("shiftleft(1, cast(bitmap_bit_position(_slot) % 8 as int))")) != 0
        return found.withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_slot", "_bucket", "_bits")
