"""Incremental loads: typed tip ingestion with a quarantine, review-fact loads
that add only new reviews, and business-dimension upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_day, read_int32, strict_datetime
from starmart.plans.star import REVIEW_KEY_COLUMNS, review_days
from starmart.plans.warehouse import DateDimensionLoader, load_date_dimension, stored_star
from starmart.session import saved
from starmart.sources import (
    SCHEMAS,
    Sources,
    append_table,
    overwrite_table,
    read_multiline_csv,
    read_warehouse_table,
)

TIP_COLUMNS = ["user_id", "business_id", "text", "date", "compliment_count"]


def split_tips(tips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected raw rows).

    A tip is accepted when both ids are present and its date is an exact, real
    ``yyyy-MM-dd HH:mm:ss``; rejected rows keep every raw field unchanged.
    """
    tagged = tips.withColumn("tip_time", strict_datetime(F.col("date")))
    ok = F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("tip_time").isNotNull()
    accepted = tagged.where(ok).select(
        "user_id", "business_id", "text", "tip_time",
        read_int32(F.col("compliment_count")).alias("compliment_count"))
    rejected = tagged.where(~ok).select(*TIP_COLUMNS)
    return accepted, rejected


def ingest_tip_files(spark: SparkSession, csv_path: str, target: str, escape: str = "\\") -> tuple[str, str]:
    """Read tip CSV files (multi-line, header, string schema) and write the typed
    table and the quarantine under ``target``, replacing earlier loads."""
    tips = read_multiline_csv(spark, csv_path, SCHEMAS["tip"], escape=escape)
    accepted, rejected = split_tips(tips)
    out_ok, out_bad = f"{target.rstrip('/')}/tips", f"{target.rstrip('/')}/tip_quarantine"
    accepted.write.mode("overwrite").parquet(out_ok)
    rejected.write.mode("overwrite").parquet(out_bad)
    return out_ok, out_bad


LOADED_REVIEWS = "loaded_reviews"


def _loadable(review: DataFrame) -> DataFrame:
    return (review.where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
            .select(*REVIEW_KEY_COLUMNS).distinct())


def load_first_reviews(spark: SparkSession, sources: Sources, target: str) -> None:
    """Start the warehouse folder ``target``: its date dimension and its reviews, replacing earlier ones."""
    load_date_dimension(spark, sources, target)
    overwrite_table(_loadable(sources.review), target, LOADED_REVIEWS)


def load_new_reviews(spark: SparkSession, sources: Sources, target: str) -> int:
    """Append the reviews that ``target`` lacks; returns their number.

    A review is new when no stored one has the same ids, full time and rating
    (NULLs compare equal), so only narrow source rows are compared. Unseen days
    are appended to the stored date dimension first, which never renumbers a day.
    A load that fails on its way can be repeated.
    """
    reviews, stored = _loadable(sources.review), read_warehouse_table(spark, target, LOADED_REVIEWS)
    fresh = saved(reviews.join(stored, [reviews[c].eqNullSafe(stored[c]) for c in REVIEW_KEY_COLUMNS], "left_anti"))
    added = fresh.count()
    # Days of reviews without a user belong to the date dimension, too.
    DateDimensionLoader(spark, target).append(review_days(sources))
    if added:
        append_table(fresh, target, LOADED_REVIEWS)
    return added


def loaded_review_fact(spark: SparkSession, sources: Sources, target: str) -> DataFrame:
    """The review fact of the stored reviews.

    Its three counts change with every load, so they are added here and not stored.
    """
    star = stored_star(spark, sources, target)
    stored = read_warehouse_table(spark, target, LOADED_REVIEWS).withColumn("day", calendar_day(F.col("date")))
    return star.with_review_counts(stored.join(star.day_lookup, "day"))


def merge_business_snapshot(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert: every business in the snapshot takes the snapshot's rows; the
    others keep their stored rows."""
    kept = stored.join(snapshot.select("business_id").distinct(), "business_id", "left_anti")
    return kept.unionByName(snapshot.select(*stored.columns))


def upsert_business_dimension(spark: SparkSession, table: str, snapshot: DataFrame) -> str:
    """Write the merged dimension as the table's next version folder and return it.

    Versions are never overwritten in place, so the merge can read the current
    version while writing the next one.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name.split("=", 1)[1]))
    current = max(versions) if versions else None
    if current is None:
        merged = snapshot
    else:
        merged = merge_business_snapshot(spark.read.parquet(f"{table}/version={current}"), snapshot)
    nxt = f"{table}/version={(current or 0) + 1}"
    merged.write.mode("overwrite").parquet(nxt)
    return nxt
