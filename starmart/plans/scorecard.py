"""Tables behind dashboards that set reviews, tips and check-ins side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import calendar_day, strict_datetime, tip_day
from starmart.plans.star import REVIEW_KEY_COLUMNS
from starmart.session import saved, stable_name, work_path
from starmart.sources import load_table, overwrite_table, read_warehouse_table


def _monthly(rows: DataFrame, day: Column, *also: str) -> GroupedData:
    return (rows.withColumn("month", F.trunc(day, "month").cast("date"))
            .where("business_id is not null and month is not null").groupBy("business_id", "month", *also))


def monthly_scorecard(review: DataFrame, tip: DataFrame, checkin: DataFrame) -> DataFrame:
    """One row per business and month in which it was reviewed, tipped or visited.

    The mean to date needs only the months' sums, so a hot business brings one row per
    month to its window.
    """
    once = review.select(REVIEW_KEY_COLUMNS).distinct()
    reviews = _monthly(once, calendar_day(F.col("date"))).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("stars").alias("rated"), F.sum("stars").alias("stars"))
    # Pairs first: a count of distinct users beside other sums would copy every row.
    pairs = _monthly(once.where("user_id is not null"), calendar_day(F.col("date")), "user_id").agg(F.lit(1))
    reviewers = pairs.groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("reviewers"))
    tips = _monthly(tip, tip_day(F.col("date"))).agg(F.count(F.lit(1)).alias("tips"))
    visits = checkin.select("business_id", F.explode(F.split("date", ",")).alias("at"))
    checkins = _monthly(visits, calendar_day(strict_datetime(F.col("at")))).agg(F.count(F.lit(1)).alias("checkins"))
    keys = ["business_id", "month"]
    together = reviews.join(reviewers, keys, "left").join(tips, keys, "full").join(checkins, keys, "full")
    so_far = Window.partitionBy("business_id").orderBy("month")
    return together.select(
        *keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reviews", "reviewers")], F.try_divide("stars", "rated").alias("mean_stars"),
        F.try_divide(F.sum("stars").over(so_far), F.sum("rated").over(so_far)).alias("mean_stars_to_date"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tips", "checkins")])


def tip_author_overlap(tip: DataFrame, review: DataFrame) -> DataFrame:
    """Of the different users who left a business tips, those who reviewed it too."""
    pair = ["business_id", "user_id"]
    authors = tip.select(pair).dropna().distinct()
    reviewed = saved(review.select(pair).dropna().distinct().withColumn("reviewed", F.lit(1)))
    return authors.join(reviewed, pair, "left").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tip_authors"), F.count("reviewed").alias("also_reviewed")).withColumn(
        "share", F.col("also_reviewed") / F.col("tip_authors"))


def business_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorecard, written as a warehouse table."""
    folder = work_path(spark, "warehouse", stable_name(source_dir, "scorecard"))
    card = monthly_scorecard(*[load_table(spark, source_dir, name) for name in ("review", "tip", "checkin")])
    overwrite_table(card, folder, "business_monthly_scorecard")
    return read_warehouse_table(spark, folder, "business_monthly_scorecard")


def tip_review_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each business's tip authors who also reviewed it."""
    return tip_author_overlap(load_table(spark, source_dir, "tip"), load_table(spark, source_dir, "review"))


BUSINESS_MONTHLY_SCORECARD_SQL = r"""
WITH r AS (
  SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
         sum(stars) AS stars, count(stars) AS rated
  FROM (SELECT DISTINCT review_id, user_id, business_id, date, stars FROM review) WHERE date IS NOT NULL GROUP BY 1, 2),
t AS (
  SELECT business_id, CAST(date_trunc('month', TRY_CAST(substr(trim(date), 1, 10) AS DATE)) AS DATE) AS month, count(*) AS tips
  FROM tip WHERE regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}($| |T)') GROUP BY 1, 2),
c AS (
  SELECT business_id, CAST(date_trunc('month', TRY_CAST(trim(piece) AS TIMESTAMP)) AS DATE) AS month, count(*) AS checkins
  FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece FROM checkin)
  WHERE regexp_matches(trim(piece), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') GROUP BY 1, 2)
SELECT business_id, month, coalesce(reviews, 0) AS reviews, coalesce(reviewers, 0) AS reviewers, stars / nullif(rated, 0) AS mean_stars,
       sum(stars) OVER w / nullif(sum(rated) OVER w, 0) AS mean_stars_to_date, coalesce(tips, 0) AS tips, coalesce(checkins, 0) AS checkins
FROM r FULL JOIN t USING (business_id, month) FULL JOIN c USING (business_id, month)
WHERE business_id IS NOT NULL AND month IS NOT NULL WINDOW w AS (PARTITION BY business_id ORDER BY month)"""

TIP_REVIEW_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT business_id, user_id FROM tip WHERE business_id IS NOT NULL AND user_id IS NOT NULL),
r AS (SELECT DISTINCT business_id, user_id, 1 AS reviewed FROM review)
SELECT business_id, count(*) AS tip_authors, count(reviewed) AS also_reviewed, count(reviewed) / count(*) AS share
FROM a LEFT JOIN r USING (business_id, user_id) GROUP BY business_id"""
