"""The history of listings, kept from periodic exports of all of them.

A version of a listing lasts from the first export that shows it to the next one
that shows something else. The stored history remembers on which days each
version was seen. So an export that comes late can still split a version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import calendar_day
from starmart.session import saved, work_path
from starmart.sources import load_table, overwrite_table, read_warehouse_table

LISTING_DATA = ["name", "city", "state", "is_open", "categories"]
HISTORY = "listing_history"


def listing_versions(seen: DataFrame) -> DataFrame:
    """``business_id, valid_from, valid_to, last_seen, seen_on`` and the data of each version.

    ``seen`` has ``business_id, snapshot_date`` and the data, in any order. Of
    several rows for one day the one that sorts first counts, NULLs first.
    """
    daily = (seen.groupBy("business_id", "snapshot_date").agg(F.min(F.struct(*LISTING_DATA)).alias("data")))
    by_day = Window.partitionBy("business_id").orderBy("snapshot_date")
    starts = F.when(F.lag("snapshot_date").over(by_day).isNull() | ~F.col("data").eqNullSafe(F.lag("data").over(by_day)), 1).otherwise(0)
    numbered = daily.withColumn("starts", starts).withColumn("version", F.sum("starts").over(by_day))
    versions = numbered.groupBy("business_id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("last_seen"),
        F.array_sort(F.collect_list("snapshot_date")).alias("seen_on"), F.min("data").alias("data"))
    following = F.lead("valid_from").over(Window.partitionBy("business_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select("business_id", "valid_from", "valid_to", "last_seen", "seen_on", "data.*")


def add_snapshots(spark: SparkSession, target: str, snapshots: DataFrame, first: bool = False) -> None:
    """Take exports into the history stored in ``target``; ``first`` starts a new one. Their order doesn't matter."""
    seen = snapshots.select("business_id", "snapshot_date", *LISTING_DATA)
    if not first:
        stored = read_warehouse_table(spark, target, HISTORY)
        seen = seen.unionByName(stored.withColumn("snapshot_date", F.explode("seen_on")).select(seen.columns))
    overwrite_table(saved(listing_versions(seen)), target, HISTORY)


def credit_reviews(history: DataFrame, review: DataFrame) -> DataFrame:
    """``history`` with the number and mean rating of the reviews written while each version was valid."""
    base = review.select("review_id", "user_id", "business_id", "date", "stars").where("business_id is not null").distinct()
    # By day first: a much reviewed business joins no more rows than the calendar has days.
    days = base.groupBy(F.col("business_id").alias("reviewed"), calendar_day(F.col("date")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("total"))
    during = ((F.col("business_id") == F.col("reviewed")) & (F.col("day") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    credited = (history.join(days, during).groupBy("business_id", "valid_from")
                .agg(F.sum("n").alias("reviews"), (F.sum("total") / F.nullif(F.sum("rated"), F.lit(0))).alias("mean_stars")))
    return history.join(credited, ["business_id", "valid_from"], "left").select(
        "business_id", "valid_from", "valid_to", "last_seen", *LISTING_DATA,
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "mean_stars")


def business_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every listing, with the reviews written during it."""
    target = work_path(spark, "listings", uuid.uuid4().hex)
    add_snapshots(spark, target, load_table(spark, source_dir, "listing_snapshot"), first=True)
    return credit_reviews(read_warehouse_table(spark, target, HISTORY), load_table(spark, source_dir, "review"))


BUSINESS_HISTORY_SQL = """
WITH s AS (
  SELECT business_id, snapshot_date, name, city, state, is_open, categories FROM listing_snapshot
  QUALIFY row_number() OVER (PARTITION BY business_id, snapshot_date
    ORDER BY name NULLS FIRST, city NULLS FIRST, state NULLS FIRST, is_open NULLS FIRST, categories NULLS FIRST) = 1),
c AS (
  SELECT *, row(name, city, state, is_open, categories) IS DISTINCT FROM
            lag(row(name, city, state, is_open, categories)) OVER w AS starts FROM s
  WINDOW w AS (PARTITION BY business_id ORDER BY snapshot_date)),
v AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY business_id ORDER BY snapshot_date) AS version FROM c),
h AS (
  SELECT business_id, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_seen,
         lead(min(snapshot_date)) OVER (PARTITION BY business_id ORDER BY min(snapshot_date)) AS valid_to,
         name, city, state, is_open, categories
  FROM v GROUP BY business_id, version, name, city, state, is_open, categories),
r AS (SELECT DISTINCT review_id, user_id, business_id, date, stars FROM review)
SELECT h.business_id, h.valid_from, h.valid_to, h.last_seen, h.name, h.city, h.state, h.is_open, h.categories,
       CAST(count(r.business_id) AS BIGINT) AS reviews, avg(r.stars) AS mean_stars
FROM h LEFT JOIN r ON r.business_id = h.business_id AND CAST(r.date AS DATE) >= h.valid_from
  AND (h.valid_to IS NULL OR CAST(r.date AS DATE) < h.valid_to)
GROUP BY ALL"""
