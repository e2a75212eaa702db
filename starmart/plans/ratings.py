"""What ratings say about a business once reviewers' habits and the passing of time are allowed for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_day
from starmart.operators.effects import solve_effects
from starmart.plans.star import REVIEW_KEY_COLUMNS
from starmart.session import saved
from starmart.sources import load_table

PENALTY = 5.0
PERIOD = 90


def fair_ratings(review: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``business_id, ratings, mean_stars, fair_stars`` of every rated business.

    A rating is the general mean, plus what the business adds, plus what its reviewer
    adds by being harsh or lenient. Few ratings pull a business towards the mean.
    """
    rated = saved(review.select(REVIEW_KEY_COLUMNS).distinct().dropna(subset=["user_id", "business_id", "stars"])
                  .select("user_id", "business_id", "stars"))
    mean = rated.agg(F.avg("stars")).first()[0] or 0.0
    effects = solve_effects(rated.withColumn("above", F.col("stars") - mean), "business_id", "user_id", "above", penalty)
    means = saved(rated.groupBy("business_id").agg(F.avg("stars").alias("mean_stars")))
    return effects.join(means, "business_id").select("business_id", F.col("n").alias("ratings"), "mean_stars",
                                                     (F.col("effect") + mean).alias("fair_stars"))


def rating_drift(review: DataFrame, days: int = PERIOD) -> DataFrame:
    """Each business's mean rating over the ``days`` up to its latest review, against as many days before."""
    daily = (review.select(REVIEW_KEY_COLUMNS).distinct().where("business_id is not null and date is not null")
             .groupBy("business_id", calendar_day(F.col("date")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars")))
    daily = saved(daily)
    latest = saved(daily.groupBy("business_id").agg(F.max("day").alias("last_day")))
    age = F.date_diff("last_day", "day")
    found = daily.join(latest, "business_id").groupBy("business_id", "last_day").agg(*[
        F.sum(F.when(when, F.col(c))).alias(f"{period}_{c}") for period, when in
        (("recent", age < days), ("previous", (age >= days) & (age < 2 * days))) for c in ("n", "rated", "stars")])
    recent, previous = (F.try_divide(F.col(f"{p}_stars"), F.col(f"{p}_rated")) for p in ("recent", "previous"))
    return found.select("business_id", "last_day", *[F.coalesce(f"{p}_n", F.lit(0)).alias(f"{p}_reviews") for p in ("recent", "previous")],
                        recent.alias("recent_mean"), previous.alias("previous_mean"), (recent - previous).alias("drift"))


def fair_business_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean ratings corrected for harsh and lenient reviewers and for few ratings."""
    return fair_ratings(load_table(spark, source_dir, "review"))


def review_rating_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each business's 90-day mean rating."""
    return rating_drift(load_table(spark, source_dir, "review"))


REVIEW_RATING_DRIFT_SQL = """
WITH r AS (
  SELECT business_id, stars, CAST(date AS DATE) AS day, max(CAST(date AS DATE)) OVER (PARTITION BY business_id) AS last_day
  FROM (SELECT DISTINCT review_id, user_id, business_id, date, stars FROM review)
  WHERE business_id IS NOT NULL AND date IS NOT NULL)
SELECT business_id, last_day, count(*) FILTER (day > last_day - 90) AS recent_reviews,
       count(*) FILTER (day <= last_day - 90 AND day > last_day - 180) AS previous_reviews,
       avg(stars) FILTER (day > last_day - 90) AS recent_mean,
       avg(stars) FILTER (day <= last_day - 90 AND day > last_day - 180) AS previous_mean,
       avg(stars) FILTER (day > last_day - 90) - avg(stars) FILTER (day <= last_day - 90 AND day > last_day - 180) AS drift
FROM r GROUP BY business_id, last_day"""
